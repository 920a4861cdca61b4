WITH earlier AS (
    SELECT country_code, ip, network_id AS old_network, latitude AS lat1, longitude AS lon1
    FROM placed_ips WHERE longitude IS NOT NULL
), later AS (
    SELECT country_code, ip, network_id AS new_network, latitude AS lat2, longitude AS lon2
    FROM newer_placed_ips WHERE longitude IS NOT NULL
), compared AS (
    SELECT *, $geodesic_m AS metres FROM earlier FULL JOIN later USING (country_code, ip)
)
SELECT country_code,
    count(lat1 + lat2) AS kept,
    count(lat2) - kept AS gained,
    count(lat1) - kept AS lost,
    count(*) FILTER (old_network <> new_network) AS other_network,
    count(*) FILTER (metres > 250) AS moved
FROM countries LEFT JOIN compared USING (country_code)
GROUP BY country_code
