SELECT country_code, ip, metres AS distance_m, network_a, network_b
FROM differently_named_pairs WHERE metres > 750 AND network_a < network_b
QUALIFY row_number() OVER (
    PARTITION BY country_code, ip ORDER BY (round(metres, 6), network_a, network_b) DESC) = 1
