SELECT country_code, ip, ssid,
    count(DISTINCT (latitude, longitude)) FILTER (latitude <> 0 AND longitude <> 0) AS locations,
    count(DISTINCT ifa) AS ifas, count(DISTINCT timestamp_ms) AS timestamps
FROM sightings JOIN countries USING (country_code)
WHERE ptime >= 2022110000 AND ip IS NOT NULL AND ssid <> '' GROUP BY ALL
