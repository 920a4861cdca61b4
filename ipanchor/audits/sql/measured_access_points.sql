SELECT country_code, bssid, favg(latitude) AS latitude, favg(longitude) AS longitude,
    min(latitude) AS lat1, min(longitude) AS lon1, max(latitude) AS lat2, max(longitude) AS lon2
FROM (SELECT * FROM bssid_dictionary WHERE $is_placed) GROUP BY country_code, bssid
