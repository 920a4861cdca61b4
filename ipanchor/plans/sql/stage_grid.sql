SELECT country_code, unnest(range(10)) AS step,
    unnest(['1', '2', '3', '3.1', '4', '4.1', '5', '6', '6.1', 'final']) AS stage
FROM countries
