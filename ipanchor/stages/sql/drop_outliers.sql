SELECT *,
    percent_rank() OVER (PARTITION BY country_code ORDER BY ssid_per_ip) AS percent_rank_ssid_per_ip,
    percent_rank() OVER (PARTITION BY country_code ORDER BY ips_per_ssid) AS percent_rank_ips_per_ssid
FROM (
    SELECT *, count(DISTINCT ssid) OVER (PARTITION BY country_code, ip) AS ssid_per_ip,
        count(DISTINCT ip) OVER (PARTITION BY country_code, ssid) AS ips_per_ssid
    FROM raw_sightings
)
QUALIFY percent_rank_ssid_per_ip < 0.99 AND percent_rank_ips_per_ssid < 0.99
