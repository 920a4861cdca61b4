SELECT * FROM sightings
WHERE country_code IN (SELECT * FROM countries)
    AND ssid NOT IN ('', '<unknown ssid>') AND bssid <> ''
