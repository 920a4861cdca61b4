SELECT busiest.*, coalesce(max(stage) FILTER (stage <> 'final'), 'unseen') AS last_stage
FROM (
    SELECT country_code, ip, count(*) AS events,
        row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, ip) AS place
    FROM bids JOIN countries USING (country_code) ANTI JOIN placed_ips USING (country_code, ip)
    WHERE pday = 20221025 AND ip IS NOT NULL GROUP BY country_code, ip QUALIFY place <= 100
) busiest LEFT JOIN stage_addresses USING (country_code, ip)
GROUP BY ALL
