SELECT *, $geodesic_m AS metres FROM (
    SELECT country_code, ip, a.network_id AS network_a, b.network_id AS network_b,
        a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM lasting_networks a JOIN lasting_networks b USING (country_code, ip)
    WHERE a.ssid <> b.ssid
)
