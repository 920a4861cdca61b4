SELECT country_code, ip, bssid, ifa, timestamp_ms, network_id, $geodesic_m AS geodesic_m,
    if($sphere_m < 0.001, 0, $sphere_m) AS sphere_m
FROM (
    SELECT *, if($is_placed, latitude, NULL) AS lat1, if($is_placed, longitude, NULL) AS lon1
    FROM raw_sightings
) JOIN (
    SELECT *, if($is_placed, latitude, NULL) AS lat2, if($is_placed, longitude, NULL) AS lon2
    FROM listed_access_points
) USING (country_code, bssid)
