WITH points AS (
    SELECT *, [country_code, ip] AS grp, 1000 AS link_m FROM attach_networks WHERE $on_earth
)
SELECT *, count(*) OVER place / count(*) OVER address AS share,
    count(DISTINCT network_id) OVER address AS ip_networks,
    min(latitude) OVER place AS lat1, min(longitude) OVER place AS lon1,
    max(latitude) OVER place AS lat2, max(longitude) OVER place AS lon2
FROM $chain_clusters
WINDOW address AS (PARTITION BY grp), place AS (PARTITION BY grp, cluster)
