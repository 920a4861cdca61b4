SELECT country_code, pday, count(*) AS total_events, count(latitude) AS located_events,
    count(latitude) / count(*) AS ratio
FROM locate_bids JOIN countries USING (country_code) GROUP BY ALL
