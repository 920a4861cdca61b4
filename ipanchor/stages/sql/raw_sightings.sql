SELECT country_code, ip, ssid, bssid, ifa, timestamp_ms, latitude, longitude
FROM named_sightings WHERE ptime BETWEEN $first_hour AND $last_hour
