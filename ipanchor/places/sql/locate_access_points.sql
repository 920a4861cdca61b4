WITH fixes AS (
    SELECT DISTINCT *, latitude AS lat1, longitude AS lon1 FROM raw_sightings
    WHERE $is_placed AND bssid NOT IN ('02:00:00:00:00:00', '00:00:00:00:00:00')
), centres AS (
    SELECT country_code, bssid, list_sort(list(lat1))[(count(*) + 1) // 2] AS lat2,
        list_sort(list(lon1))[(count(*) + 1) // 2] AS lon2
    FROM fixes GROUP BY ALL
)
SELECT country_code, bssid, lat2 AS latitude, lon2 AS longitude,
    ceil(quantile_cont(metres, 0.75) / 50)::BIGINT * 50 AS accuracy,
    count(*) AS events, count(DISTINCT ifa) AS ifas, count(listed) > 0 AS measured
FROM (SELECT *, $geodesic_m AS metres FROM fixes JOIN centres USING (country_code, bssid))
LEFT JOIN (
    SELECT DISTINCT country_code, bssid, true AS listed FROM bssid_dictionary WHERE $is_placed
) USING (country_code, bssid)
GROUP BY ALL
