WITH points AS (
    SELECT *, [country_code, ssid] AS grp, 500 AS link_m
    FROM (SELECT DISTINCT country_code, ssid, bssid FROM raw_sightings)
    JOIN measured_access_points USING (country_code, bssid)
    WHERE bssid NOT IN ('02:00:00:00:00:00', '00:00:00:00:00:00')
)
SELECT country_code,
    concat_ws('_', country_code, ssid,
        row_number() OVER (PARTITION BY country_code, ssid ORDER BY min(bssid)) - 1) AS network_id,
    ssid, string_agg(bssid, ',' ORDER BY bssid) AS bssid_list,
    favg(latitude) AS latitude, favg(longitude) AS longitude
FROM $chain_clusters GROUP BY country_code, ssid, cluster
