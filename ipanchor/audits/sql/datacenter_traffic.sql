SELECT feed, country_code, count(*) AS events, count(ip_string) AS datacenter_events,
    count(DISTINCT ip_string) AS datacenter_ips, count(ip_string) / count(*) AS datacenter_share
FROM (
    SELECT 'sightings' AS feed, country_code, ip FROM sightings
    UNION ALL SELECT 'bids', country_code, ip FROM bids
) LEFT JOIN (SELECT DISTINCT ip_string FROM datacenters) ON ip = ip_string
GROUP BY ALL
