WITH RECURSIVE listed AS (
    SELECT country_code, network_id,
        nullif(unnest(string_split(coalesce(bssid_list, ''), ',')), '') AS bssid
    FROM network_dictionary WHERE country_code <> '' AND network_id <> ''
), steps AS (
    SELECT country_code, network_a AS network_id, network_b AS other FROM similar_network_names
    UNION ALL
    SELECT country_code, network_b, network_a FROM similar_network_names
), reach AS (
    SELECT DISTINCT country_code, network_id, network_id AS other FROM listed
    UNION
    SELECT r.country_code, r.network_id, s.other
    FROM reach r JOIN steps s ON r.country_code = s.country_code AND r.other = s.network_id
), grouped AS (
    SELECT * FROM listed
    JOIN (SELECT country_code, network_id, min(other) AS kin FROM reach GROUP BY ALL)
        USING (country_code, network_id)
)
SELECT country_code, network_id, bssids,
    first(network_id) OVER (relatives ORDER BY bssids DESC, network_id) AS canonical_id,
    count(*) OVER relatives AS family_networks, family_bssids
FROM (SELECT country_code, network_id, kin, count(DISTINCT bssid) AS bssids FROM grouped GROUP BY ALL)
JOIN (SELECT country_code, kin, count(DISTINCT bssid) AS family_bssids FROM grouped GROUP BY ALL)
    USING (country_code, kin)
WINDOW relatives AS (PARTITION BY country_code, kin)
