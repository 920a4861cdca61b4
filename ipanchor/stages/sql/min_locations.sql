-- Rounding goes by way of the decimal text, so that a written half is rounded as a half.
SELECT * FROM drop_datacenters_and_names JOIN (
    SELECT country_code, ip, count(DISTINCT (
        coalesce(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 24)), 6)::DOUBLE, latitude),
        coalesce(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 24)), 6)::DOUBLE, longitude)
    )) AS locations
    FROM drop_datacenters_and_names WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL HAVING locations >= 3
) USING (country_code, ip)
