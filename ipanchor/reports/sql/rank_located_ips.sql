SELECT country_code, ip, network_id, max_distance, accuracy, ifas,
    row_number() OVER (
        PARTITION BY country_code ORDER BY round(max_distance, 2) DESC NULLS LAST, ip NULLS LAST
    ) AS distance_place,
    row_number() OVER (
        PARTITION BY country_code ORDER BY ifas DESC NULLS LAST, ip NULLS LAST
    ) AS device_place
FROM locate_ips_all_countries
