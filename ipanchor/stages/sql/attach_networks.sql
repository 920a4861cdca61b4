SELECT DISTINCT country_code, ip, network_id, ifa, timestamp_ms, locations, d.latitude, d.longitude
FROM min_locations JOIN listed_access_points d USING (country_code, bssid)
