SELECT * FROM locate_ips_all_countries WHERE country_code <> 'LBN'
UNION ALL
SELECT * FROM newer_locate_ips_all_countries WHERE country_code = 'LBN'
