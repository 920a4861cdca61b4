SELECT country_code, ip, ssid, count(*) AS events,
    count(DISTINCT (latitude, longitude)) FILTER (latitude + longitude IS NOT NULL) AS locations,
    count(DISTINCT ifa) AS ifas, count(DISTINCT timestamp_ms) AS timestamps
FROM locate_by_bssid WHERE ip IS NOT NULL GROUP BY ALL
