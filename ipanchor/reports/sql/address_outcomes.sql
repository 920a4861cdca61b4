SELECT country_code, ip, count(*) FILTER (stage = '1') AS events,
    max(stage) FILTER (stage <> 'final') AS last_stage, count(latitude) > 0 AS located
FROM stage_addresses LEFT JOIN placed_ips USING (country_code, ip)
WHERE ip IS NOT NULL GROUP BY ALL
