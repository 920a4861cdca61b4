SELECT country_code, bssid, first(ssid ORDER BY votes DESC, ssid) AS ssid, count(*) AS events,
    count(DISTINCT ip) AS ips, count(DISTINCT ifa) AS ifas
FROM (
    SELECT *, count(*) OVER (PARTITION BY country_code, bssid, ssid) AS votes
    FROM raw_sightings ANTI JOIN listed_access_points USING (country_code, bssid)
) GROUP BY ALL
