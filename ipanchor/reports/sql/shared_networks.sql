SELECT country_code, network_id, sum(events)::BIGINT AS events, list(ip ORDER BY ip) AS ips,
    row_number() OVER (PARTITION BY country_code ORDER BY sum(events) DESC, network_id) AS place
FROM (
    SELECT country_code, ip, events, unnest(networks) AS network_id
    FROM locate_ips_all_countries WHERE ip IS NOT NULL
) GROUP BY country_code, network_id HAVING count(DISTINCT ip) > 3
