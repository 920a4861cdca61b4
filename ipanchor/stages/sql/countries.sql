SELECT unnest($countries) AS country_code
