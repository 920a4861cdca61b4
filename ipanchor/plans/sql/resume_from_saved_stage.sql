SELECT g.country_code, g.stage, g.step <= 4 AS reused,
    count(a.stage) AS row_count, count(DISTINCT ip) AS ips
FROM stage_grid g LEFT JOIN stage_addresses a USING (country_code, stage) GROUP BY ALL
