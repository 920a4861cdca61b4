SELECT country_code, event_day, count(*) AS events,
    count(*) FILTER (floor(ptime / 100) > event_day) AS late_events,
    count(*) FILTER (coalesce(ssid, '') IN ('', '<unknown ssid>')) AS unnamed_events,
    count(*) FILTER (NOT $is_placed) AS unplaced_events
FROM (
    SELECT *, CASE WHEN timestamp_ms >= 0 AND timestamp_ms < epoch_ms(TIMESTAMP '2100-01-01')
        THEN strftime(epoch_ms(timestamp_ms), '%Y%m%d')::BIGINT END AS event_day
    FROM sightings JOIN countries USING (country_code)
) GROUP BY ALL
