SELECT country_code, ip, networks, ip_networks, events, share,
    $geodesic_m AS diagonal_m, latitude, longitude
FROM (
    SELECT country_code, ip, ip_networks, share, lat1, lon1, lat2, lon2, count(*) AS events,
        count(DISTINCT network_id) AS networks,
        favg(latitude) AS latitude, favg(longitude) AS longitude
    FROM clustered_attachments GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY country_code, ip ORDER BY (events, lat1, lon1) DESC) = 1
