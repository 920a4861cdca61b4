WITH words AS (SELECT *, unnest($countries) AS country_code FROM blocked_words),
named AS (
    SELECT *, (SELECT count(*) FROM blocked_words WHERE contains(ssid, word)) AS words_hit
    FROM raw_sightings
)
SELECT w.country_code, word, category, count(ssid) AS events, count(DISTINCT ssid) AS ssids,
    count(DISTINCT ip) AS ips, count(*) FILTER (words_hit = 1) AS sole_events
FROM words w LEFT JOIN named n ON w.country_code = n.country_code AND contains(ssid, word)
GROUP BY ALL
