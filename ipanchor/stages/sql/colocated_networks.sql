SELECT * FROM attach_networks SEMI JOIN (
    SELECT * FROM (
        SELECT DISTINCT country_code, ip, network_id, lat1, lon1, lat2, lon2
        FROM clustered_attachments WHERE share >= 0.8 AND ip_networks <= 10
    ) WHERE $geodesic_m <= 1000
) USING (country_code, ip, network_id)
WHERE $on_earth
