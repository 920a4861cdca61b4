CASE WHEN regexp_full_match(string_split(network_id, '_')[-1], '-?[0-9]{1,18}')
    THEN string_split(network_id, '_')[-1]::BIGINT END
