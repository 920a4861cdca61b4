SELECT country_code, bssid,
    CASE WHEN bssid IN ('02:00:00:00:00:00', '00:00:00:00:00:00') THEN 'placeholder'
        WHEN NOT regexp_full_match(bssid, '([0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}') THEN 'malformed'
        WHEN metres > 1000 THEN 'travelling' END AS reason,
    count(*) AS events, count(DISTINCT ip) AS ips
FROM raw_sightings
LEFT JOIN (SELECT *, $geodesic_m AS metres FROM measured_access_points) USING (country_code, bssid)
WHERE reason IS NOT NULL GROUP BY ALL
