WITH errors AS MATERIALIZED (
    SELECT country_code, ip, accuracy, $geodesic_m AS metres
    FROM (
        SELECT country_code, ip, latitude AS lat1, longitude AS lon1
        FROM sightings WHERE ptime > $last_hour AND $is_placed
    ) JOIN (
        SELECT country_code, ip, accuracy, latitude AS lat2, longitude AS lon2
        FROM placed_ips WHERE longitude IS NOT NULL AND accuracy IS NOT NULL
    ) USING (country_code, ip)
)
SELECT country_code, accuracy, count(DISTINCT ip) AS ips, count(*) AS events,
    count(*) FILTER (metres <= accuracy) AS hits, hits / events AS hit_share,
    median(metres) AS median_error
FROM errors GROUP BY country_code, accuracy
