WITH times AS (
    SELECT country_code, ip, ssid, timestamp_ms, count(*) AS events
    FROM named_sightings WHERE ip IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY ALL
), silences AS (
    SELECT *, timestamp_ms::HUGEINT - lag(timestamp_ms) OVER (
        PARTITION BY country_code, ip, ssid ORDER BY timestamp_ms) AS silence
    FROM times
), spells AS (
    SELECT *, count(*) FILTER (silence >= 1296000000) OVER (
        PARTITION BY country_code, ip, ssid ORDER BY timestamp_ms) AS spell
    FROM silences
)
SELECT country_code, ip, ssid, min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    sum(events)::BIGINT AS events
FROM spells GROUP BY country_code, ip, ssid, spell
