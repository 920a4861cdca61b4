SELECT country_code, bssid, count(*) AS entries,
    list_sort(list_distinct(list(network_id))) AS networks
FROM listed_access_points GROUP BY ALL HAVING entries >= 2
