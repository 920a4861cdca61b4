SELECT country_code, ip, ssid, coalesce(seen.events, 0) AS events,
    coalesce(l.events, 0) AS located_events, coalesce(l.locations, 0) AS located_locations,
    coalesce(l.ifas, 0) AS located_ifas, coalesce(l.timestamps, 0) AS located_timestamps,
    coalesce(r.locations, 0) AS recent_locations, coalesce(r.ifas, 0) AS recent_ifas,
    coalesce(r.timestamps, 0) AS recent_timestamps, coalesce(networks, 0) AS networks
FROM (SELECT country_code, ip, ssid, count(*) AS events FROM raw_sightings GROUP BY ALL) seen
FULL JOIN ip_name_profile r USING (country_code, ip, ssid)
LEFT JOIN ip_name_profile_located l USING (country_code, ip, ssid)
LEFT JOIN (
    SELECT country_code, ssid, count(DISTINCT nullif(network_id, '')) AS networks
    FROM network_dictionary GROUP BY ALL
) USING (country_code, ssid)
WHERE country_code = 'LBN' AND ip = '100.64.0.1'
