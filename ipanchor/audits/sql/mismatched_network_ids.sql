SELECT country_code, network_id, ssid, id_name, count(*) AS row_count
FROM (SELECT *, $name_in_id AS id_name FROM network_dictionary WHERE network_id <> '')
WHERE ssid IS NULL OR ssid <> id_name GROUP BY ALL
