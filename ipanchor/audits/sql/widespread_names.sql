SELECT country_code, ssid, count(DISTINCT ip) AS ips, count(*) AS events,
    rank() OVER (PARTITION BY country_code ORDER BY count(DISTINCT ip) DESC) AS place
FROM raw_sightings GROUP BY country_code, ssid
QUALIFY place <= ceil(count(*) OVER (PARTITION BY country_code) / 1000)
