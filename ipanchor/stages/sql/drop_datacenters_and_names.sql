SELECT country_code, ip, bssid, ifa, timestamp_ms, latitude, longitude
FROM drop_outliers
WHERE NOT EXISTS (SELECT 1 FROM datacenters WHERE ip_string = ip)
    AND NOT EXISTS (SELECT 1 FROM blocked_words WHERE contains(ssid, word))
