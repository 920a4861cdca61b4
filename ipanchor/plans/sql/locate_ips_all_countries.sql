WITH activity AS (
    SELECT country_code, ip,
        count(DISTINCT ifa) AS ifas, count(*) AS events, count(DISTINCT ssid) AS ssids
    FROM raw_sightings WHERE ip IS NOT NULL GROUP BY ALL
), observations AS (
    SELECT DISTINCT country_code, ip, ssid,
        if(abs(latitude) <= 90, nullif(latitude, 0), NULL) AS lat2,
        if(abs(longitude) <= 180, nullif(longitude, 0), NULL) AS lon2
    FROM raw_sightings JOIN activity USING (country_code, ip) WHERE ssids <= 10
), matches AS MATERIALIZED (
    SELECT *, $geodesic_m AS metres
    FROM (
        SELECT country_code, ssid, network_id, latitude AS lat1, longitude AS lon1
        FROM anchor_networks
    ) LEFT JOIN observations USING (country_code, ssid)
    WHERE (abs(lat1 - lat2) > 0.01 AND lon1 + lon2 IS NOT NULL) IS NOT TRUE
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, ip, network_id) AS votes
    FROM matches WHERE (metres > 250) IS NOT TRUE
)
SELECT * FROM (
    SELECT country_code, ip, first(network_id ORDER BY votes DESC, network_id) AS network_id,
        list_sort(list_distinct(list(network_id))) AS networks,
        favg(lat2) AS latitude, favg(lon2) AS longitude,
        min(metres) AS min_distance, max(metres) AS max_distance,
        ceil(quantile_cont(metres, 0.75) / 50)::BIGINT * 50 AS accuracy
    FROM kept GROUP BY ALL
) LEFT JOIN activity USING (country_code, ip)
