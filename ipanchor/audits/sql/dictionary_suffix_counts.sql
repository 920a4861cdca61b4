SELECT country_code, count(*) AS total_rows, count(*) FILTER (number >= 0) AS non_negative,
    count(*) FILTER (number < 0) AS negative, count(*) - count(number) AS unparsed
FROM (SELECT country_code, $number_in_id AS number FROM network_dictionary) GROUP BY ALL
