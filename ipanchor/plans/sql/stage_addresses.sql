SELECT '1' AS stage, country_code, ip FROM raw_sightings
UNION ALL SELECT '2', country_code, ip FROM drop_outliers
UNION ALL SELECT '3', country_code, ip FROM drop_datacenters_and_names
UNION ALL SELECT '3.1', country_code, ip FROM min_locations
UNION ALL SELECT '4', country_code, ip FROM attach_networks
UNION ALL SELECT '4.1', country_code, ip FROM colocated_networks
UNION ALL SELECT '5', country_code, ip FROM lasting_networks
UNION ALL SELECT '6', country_code, ip FROM drop_spread_ips
UNION ALL SELECT '6.1', country_code, ip FROM anchor_networks
UNION ALL SELECT 'final', country_code, ip FROM locate_ips_all_countries
