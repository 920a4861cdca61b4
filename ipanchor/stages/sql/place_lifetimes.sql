WITH points AS (SELECT *, [country_code, ip] AS grp, 500 AS link_m FROM network_profile)
SELECT *, (min(max_ts) OVER place)::HUGEINT - min(min_ts) OVER place AS span_min,
    (max(max_ts) OVER place)::HUGEINT - min(min_ts) OVER place AS span_max,
    len(list_distinct(flatten(list(ifas) OVER place))) AS place_ifas
FROM $chain_clusters WINDOW place AS (PARTITION BY grp, cluster)
