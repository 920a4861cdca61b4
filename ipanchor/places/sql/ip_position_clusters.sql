WITH points AS (
    SELECT *, [country_code, ip] AS grp, 1000 AS link_m
    FROM raw_sightings WHERE ip IS NOT NULL AND $is_placed
)
SELECT country_code, ip,
    row_number() OVER (PARTITION BY country_code, ip ORDER BY cluster) - 1 AS cluster_id,
    cluster.latitude AS first_latitude, cluster.longitude AS first_longitude,
    count(DISTINCT (latitude, longitude)) AS positions, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code, ip) AS event_share
FROM $chain_clusters GROUP BY country_code, ip, cluster
