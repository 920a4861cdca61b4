SELECT country_code, stage,
    (SELECT count(*) FROM (SELECT DISTINCT ip FROM watched_ips)) AS list_ips,
    count(DISTINCT ip) AS matched_ips
FROM stage_grid
LEFT JOIN (SELECT * FROM stage_addresses SEMI JOIN watched_ips USING (ip)) USING (country_code, stage)
GROUP BY country_code, stage
