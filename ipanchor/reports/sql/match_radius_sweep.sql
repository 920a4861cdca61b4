WITH addresses AS (
    SELECT country_code, ip, count(*) AS events
    FROM raw_sightings GROUP BY ALL HAVING count(DISTINCT ssid) <= 10
), pairs AS (
    SELECT s.country_code, s.ip, addresses.events,
        s.latitude AS lat1, s.longitude AS lon1, a.latitude AS lat2, a.longitude AS lon2
    FROM (SELECT * FROM raw_sightings WHERE $is_placed) s
    JOIN addresses USING (country_code, ip)
    JOIN anchor_networks a ON a.country_code = s.country_code AND a.ssid = s.ssid
        AND abs(a.latitude - s.latitude) <= 0.01
), nearest AS (
    SELECT country_code, ip, events, min(metres) AS metres
    FROM (SELECT *, $geodesic_m AS metres FROM pairs) GROUP BY ALL
), radii AS (
    SELECT *, unnest([25, 50, 100, 250, 500]::BIGINT[]) AS radius_m FROM countries
)
SELECT r.*, count(ip) AS ips, coalesce(sum(events), 0)::BIGINT AS events
FROM radii r LEFT JOIN nearest n ON n.country_code = r.country_code AND metres <= radius_m
GROUP BY ALL
