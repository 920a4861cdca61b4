SELECT DISTINCT * FROM (
    SELECT country_code, network_id, latitude, longitude,
        unnest(string_split(bssid_list, ',')) AS bssid
    FROM network_dictionary WHERE country_code IS NOT NULL AND network_id <> ''
) WHERE bssid <> ''
