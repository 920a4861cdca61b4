SELECT stage, country_code, ip, network_id, latitude, longitude, ifas, events,
    row_number() OVER (
        PARTITION BY stage, country_code ORDER BY ifas DESC NULLS LAST, ip NULLS LAST, network_id
    ) AS place
FROM (
    SELECT '6.1' AS stage, * FROM anchor_networks
    UNION ALL BY NAME SELECT 'final' AS stage, * FROM locate_ips_all_countries
) WHERE network_id LIKE 'LBN_Qelvo_%' OR network_id LIKE '"LBN_%'
