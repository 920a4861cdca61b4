SELECT country_code, ip, ssid, count(*) AS events, count(DISTINCT ifa) AS ifas,
    min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    count(DISTINCT floor(ptime / 10000)) AS months
FROM named_sightings WHERE ip IS NOT NULL AND ptime IS NOT NULL GROUP BY ALL
