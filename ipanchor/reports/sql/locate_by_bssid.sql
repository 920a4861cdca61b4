SELECT country_code, ip, ssid, bssid, ifa, timestamp_ms, m.latitude, m.longitude
FROM raw_sightings JOIN (
    SELECT country_code, bssid, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM bssid_dictionary GROUP BY ALL
) m USING (country_code, bssid)
