SELECT country_code,
    CASE WHEN coalesce(country_code, '') NOT IN (SELECT * FROM countries) THEN 'other_country'
        WHEN coalesce(ptime, 0) NOT BETWEEN $first_hour AND $last_hour THEN 'outside_window'
        WHEN coalesce(ssid, '') = '' THEN 'no_ssid'
        WHEN ssid = '<unknown ssid>' THEN 'unknown_ssid'
        WHEN coalesce(bssid, '') = '' THEN 'no_bssid'
        ELSE 'accepted' END AS verdict,
    count(*) AS row_count, count(*) - count(ip) AS no_ip, count(*) - count(ifa) AS no_device,
    count(*) - count(timestamp_ms) AS no_time, count(*) FILTER (NOT $is_placed) AS no_position
FROM sightings GROUP BY ALL
