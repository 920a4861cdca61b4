coalesce(array_to_string(string_split(network_id, '_')[2:-2], '_'), '')
