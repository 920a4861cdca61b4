WITH points AS (
    SELECT *, [country_code, ip] AS grp, 200 AS link_m FROM attach_networks WHERE $on_earth
)
SELECT country_code, ip, count(DISTINCT network_id) AS networks, count(*) AS events,
    favg(latitude) AS latitude, favg(longitude) AS longitude
FROM $chain_clusters GROUP BY ALL HAVING networks <= 10 AND count(DISTINCT cluster) = 1
