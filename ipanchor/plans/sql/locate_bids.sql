SELECT pday, country_code, ip, network_id, latitude, longitude, accuracy
FROM bids LEFT JOIN placed_ips USING (country_code, ip)
