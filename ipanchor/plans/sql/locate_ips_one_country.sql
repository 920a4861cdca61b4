SELECT * FROM locate_ips_all_countries WHERE country_code = 'LBN'
