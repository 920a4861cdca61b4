WITH points AS (SELECT *, [country_code, ip, ssid] AS grp, 500 AS link_m FROM drop_spread_ips)
SELECT country_code, ip, network_id, ssid,
    if(share > 0.9, latitude, NULL) AS latitude, if(share > 0.9, longitude, NULL) AS longitude,
    ifas, events,
    dense_rank() OVER (
        PARTITION BY grp ORDER BY round(cluster.latitude, 11), cluster.longitude) - 1 AS cluster_id
FROM (
    SELECT *,
        sum(events) OVER (PARTITION BY grp, cluster) / sum(events) OVER (PARTITION BY grp) AS share
    FROM $chain_clusters
)
