WITH spots AS MATERIALIZED (
    SELECT *, row_number() OVER () AS spot FROM raw_sightings WHERE $is_placed
), neighbours AS MATERIALIZED (
    SELECT spot, other FROM (
        SELECT a.spot, b.spot AS other,
            a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
        FROM spots a JOIN spots b USING (country_code, ssid)
        WHERE abs(a.latitude - b.latitude) <= 0.005
    ) WHERE $sphere_m <= 500
), points AS (
    SELECT *, [country_code, ssid] AS grp, 500 AS link_m FROM spots
    WHERE spot IN (SELECT spot FROM neighbours GROUP BY spot HAVING count(*) >= 3)
), members AS (
    SELECT neighbours.spot, min(cluster) AS cluster, bool_or(neighbours.spot = other) AS is_core
    FROM neighbours JOIN $chain_clusters core ON core.spot = other GROUP BY neighbours.spot
)
SELECT country_code, ssid,
    row_number() OVER (PARTITION BY country_code, ssid ORDER BY cluster) - 1 AS cluster_id,
    cluster.latitude AS first_latitude, cluster.longitude AS first_longitude,
    count(*) AS events, count(*) FILTER (is_core) AS core_events, count(DISTINCT ip) AS ips
FROM spots JOIN members USING (spot) GROUP BY country_code, ssid, cluster
