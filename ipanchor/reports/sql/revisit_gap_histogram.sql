SELECT country_code, gap_days::BIGINT AS gap_days, count(*) AS gaps,
    count(DISTINCT (ip, ssid)) AS pairs
FROM (
    SELECT *, (timestamp_ms::HUGEINT - lag(timestamp_ms) OVER (
        PARTITION BY country_code, ip, ssid ORDER BY timestamp_ms)) // 86400000 AS gap_days
    FROM (
        SELECT DISTINCT country_code, ip, ssid, timestamp_ms
        FROM raw_sightings WHERE ip IS NOT NULL AND timestamp_ms IS NOT NULL
    )
) WHERE gap_days IS NOT NULL GROUP BY ALL
