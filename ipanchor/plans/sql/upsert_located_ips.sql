WITH earlier AS (SELECT * FROM placed_ips WHERE longitude IS NOT NULL),
later AS (SELECT * FROM newer_placed_ips WHERE longitude IS NOT NULL)
SELECT *, 2022101800::BIGINT AS window_end, 'retained' AS outcome, NULL::BIGINT AS moved_m
FROM earlier ANTI JOIN later USING (country_code, ip)
UNION ALL
SELECT * EXCLUDE (lat1, lon1, lat2, lon2), 2022113023, if(lat1 IS NULL, 'inserted', 'updated'),
    round($geodesic_m)::BIGINT
FROM (
    SELECT later.*, earlier.latitude AS lat1, earlier.longitude AS lon1,
        later.latitude AS lat2, later.longitude AS lon2
    FROM later LEFT JOIN earlier USING (country_code, ip)
)
