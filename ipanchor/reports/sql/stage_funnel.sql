SELECT country_code, stage, ips,
    ips / nullif(lag(ips) OVER (PARTITION BY country_code ORDER BY step), 0) AS ratio
FROM (
    SELECT g.country_code, g.stage, g.step, count(a.stage) AS ips
    FROM stage_grid g
    LEFT JOIN (SELECT DISTINCT * FROM stage_addresses) a USING (country_code, stage)
    WHERE g.stage <> 'final' GROUP BY ALL
)
