SELECT country_code, ip, network_id, count(*) AS events, count(DISTINCT ifa) AS ifas,
    min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    coalesce(max_ts::HUGEINT - min_ts >= 1296000000 AND ifas >= 2, false) AS lasting
FROM named_sightings
JOIN (SELECT DISTINCT country_code, bssid, network_id FROM listed_access_points)
    USING (country_code, bssid)
WHERE ip IS NOT NULL GROUP BY country_code, ip, network_id
