WITH reached AS (
    SELECT country_code, ip, network_id, max(stage) AS last_stage FROM (
        SELECT country_code, ip, network_id, '4' AS stage FROM attach_networks
        UNION ALL SELECT country_code, ip, network_id, '4.1' FROM colocated_networks
        UNION ALL SELECT country_code, ip, network_id, '5' FROM lasting_networks
        UNION ALL SELECT country_code, ip, network_id, '6.1' FROM anchor_networks
    ) GROUP BY ALL
)
SELECT country_code, ip, network_id, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code, ip) AS event_share,
    (max(timestamp_ms)::HUGEINT - min(timestamp_ms)) / 86400000 AS span_days, last_stage
FROM attach_networks JOIN reached USING (country_code, ip, network_id)
SEMI JOIN watched_ips USING (ip)
GROUP BY country_code, ip, network_id, last_stage
