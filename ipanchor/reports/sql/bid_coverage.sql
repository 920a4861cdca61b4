SELECT country_code, count(pday) AS total_events,
    count(a.ip) AS anchor_events, count(a.ip) / nullif(count(pday), 0) AS anchor_ratio,
    count(f.ip) AS final_events, count(f.ip) / nullif(count(pday), 0) AS final_ratio
FROM countries LEFT JOIN (SELECT * FROM bids WHERE pday = 20221025) USING (country_code)
LEFT JOIN (SELECT DISTINCT country_code, ip FROM anchor_networks WHERE latitude IS NOT NULL) a
    USING (country_code, ip)
LEFT JOIN placed_ips f USING (country_code, ip)
GROUP BY ALL
