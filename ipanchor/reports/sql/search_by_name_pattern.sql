SELECT *, row_number() OVER (ORDER BY ifas DESC, country_code, ip, network_id) AS place
FROM anchor_networks WHERE ssid LIKE '%Hotel%' OR ssid LIKE '%Cafe%'
