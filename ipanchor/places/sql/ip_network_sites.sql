WITH RECURSIVE steps AS (
    SELECT DISTINCT country_code, a.network_id, b.network_id AS other
    FROM anchor_networks a JOIN anchor_networks b USING (country_code, ip)
), reach AS (
    SELECT * FROM steps
    UNION
    SELECT r.country_code, r.network_id, s.other
    FROM reach r JOIN steps s ON r.country_code = s.country_code AND r.other = s.network_id
)
SELECT country_code, site_id, count(DISTINCT ip) AS ips, count(DISTINCT network_id) AS networks,
    sum(events)::BIGINT AS events
FROM anchor_networks
JOIN (SELECT country_code, network_id, min(other) AS site_id FROM reach GROUP BY ALL)
    USING (country_code, network_id)
GROUP BY ALL
