SELECT country_code, network_id, count(*) AS bssids, count(metres) AS measured,
    avg(metres) AS mean_offset, max(metres) AS max_offset
FROM (
    SELECT country_code, network_id, bssid, min($geodesic_m) AS metres
    FROM (
        SELECT country_code, network_id, bssid, latitude AS lat1, longitude AS lon1
        FROM listed_access_points WHERE $is_placed
    ) LEFT JOIN (
        SELECT country_code, bssid, latitude AS lat2, longitude AS lon2 FROM measured_access_points
    ) USING (country_code, bssid)
    GROUP BY country_code, network_id, bssid
) GROUP BY ALL
