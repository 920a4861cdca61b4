WITH points AS (
    SELECT *, [country_code, ip] AS grp, 1000 AS link_m,
        strftime(make_timestamp_ms(timestamp_ms), '%Y%m')::BIGINT AS pmonth
    FROM attach_networks
    WHERE $is_placed AND timestamp_ms >= epoch_ms(TIMESTAMP '2022-04-01')
        AND timestamp_ms < epoch_ms(TIMESTAMP '2022-11-01')
), owned AS MATERIALIZED (
    SELECT * FROM $chain_clusters
    QUALIFY count(*) OVER (PARTITION BY grp, pmonth, cluster)
        >= 0.8 * count(*) OVER (PARTITION BY grp, pmonth)
), periods AS (
    SELECT grp, pmonth AS valid_from, lead(pmonth) OVER (PARTITION BY grp ORDER BY pmonth) AS valid_to
    FROM (
        SELECT * FROM (SELECT DISTINCT grp, pmonth, cluster FROM owned)
        QUALIFY cluster IS DISTINCT FROM lag(cluster) OVER (PARTITION BY grp ORDER BY pmonth)
    )
)
SELECT country_code, ip, valid_from, valid_to, network_id, latitude, longitude,
    (sum(n) OVER (PARTITION BY country_code, ip, valid_from))::BIGINT AS events
FROM (
    SELECT country_code, ip, valid_from, valid_to, network_id, latitude, longitude, count(*) AS n
    FROM owned JOIN periods USING (grp)
    WHERE pmonth >= valid_from AND (pmonth >= valid_to) IS NOT TRUE GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY country_code, ip, valid_from ORDER BY n DESC, network_id, latitude, longitude) = 1
