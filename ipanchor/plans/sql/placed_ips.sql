SELECT country_code, ip, network_id, latitude, longitude, accuracy
FROM locate_ips_all_countries WHERE ip IS NOT NULL AND latitude IS NOT NULL
