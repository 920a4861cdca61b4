SELECT country_code, ip, network_id, $name_in_id AS ssid, latitude, longitude,
    len(ifas) AS ifas, events
FROM place_lifetimes WHERE span_min >= 1296000000 AND place_ifas >= 2
