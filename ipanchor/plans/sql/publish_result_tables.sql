WITH forms(form, column_names) AS (VALUES
    ('anchor', 'cluster_id events ifas ip latitude longitude network_id ssid'),
    ('network', 'events ip latitude longitude max_distance min_distance network_id ssid'),
    ('address', 'accuracy events ifas ip latitude longitude max_distance min_distance network_id'
        || ' networks ssids')
), published AS (
    SELECT *, publication = 3 AND country_code = 'LBN' AS is_newer,
        CASE WHEN stage = '6.1' THEN 'anchor' WHEN publication = 1 OR is_newer THEN 'address'
            ELSE 'network' END AS form
    FROM countries, range(1, 4) p(publication), (VALUES ('6.1'), ('final')) s(stage)
), contents AS (
    SELECT 'anchor' AS form, false AS is_newer, * FROM anchor_networks
    UNION ALL BY NAME SELECT 'anchor' AS form, true AS is_newer, * FROM newer_anchor_networks
    UNION ALL BY NAME SELECT 'network' AS form, false AS is_newer, * FROM locate_ips_by_network
    UNION ALL BY NAME SELECT 'address' AS form, false AS is_newer, * FROM locate_ips_all_countries
    UNION ALL BY NAME
    SELECT 'address' AS form, true AS is_newer, * FROM newer_locate_ips_all_countries
)
SELECT publication, country_code, stage,
    if(stage = '6.1', 'anchor_networks_', 'located_ips_') || lower(country_code) AS table_name,
    count(contents.form) AS row_count, count(DISTINCT ip) FILTER (latitude IS NOT NULL) AS located_ips,
    coalesce(sum(events), 0)::BIGINT AS events, string_split(column_names, ' ') AS column_names
FROM published JOIN forms USING (form) LEFT JOIN contents USING (country_code, form, is_newer)
GROUP BY ALL
