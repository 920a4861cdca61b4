SELECT country_code, ip, network_id, favg(latitude) AS latitude, favg(longitude) AS longitude,
    list_sort(list_distinct(list(ifa))) AS ifas,
    min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts, count(*) AS events
FROM colocated_networks GROUP BY ALL
