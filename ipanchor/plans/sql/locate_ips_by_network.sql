WITH matches AS MATERIALIZED (
    SELECT *, $geodesic_m AS metres
    FROM (
        SELECT country_code, ssid, network_id, round(latitude, 9) AS lat1, round(longitude, 9) AS lon1
        FROM anchor_networks WHERE $on_earth
    ) JOIN (
        SELECT DISTINCT country_code, ip, ssid, latitude AS lat2, longitude AS lon2
        FROM raw_sightings WHERE $on_earth
    ) USING (country_code, ssid)
    WHERE abs(lat1 - lat2) <= 0.01
)
SELECT country_code, ip, ssid, network_id, lat1 AS latitude, lon1 AS longitude,
    min(metres) AS min_distance, max(metres) AS max_distance, count(*) AS events
FROM matches WHERE metres <= 500 GROUP BY ALL
