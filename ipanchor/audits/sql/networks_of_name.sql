SELECT * FROM network_dictionary WHERE country_code = 'SGP' AND ssid = 'Zumbra@Public'
