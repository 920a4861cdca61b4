WITH by_days AS (SELECT *, unnest([7, 15, 30]::BIGINT[]) AS min_days FROM countries),
by_devices AS (SELECT *, unnest([1, 2, 3]::BIGINT[]) AS min_devices FROM by_days),
choices AS (SELECT *, unnest(['min', 'max']) AS last_seen FROM by_devices)
SELECT c.*, count(DISTINCT ip) AS ips, count(ip) AS networks
FROM choices c LEFT JOIN place_lifetimes p ON c.country_code = p.country_code
    AND if(last_seen = 'min', span_min, span_max) >= min_days * 86400000
    AND place_ifas >= min_devices
GROUP BY ALL
