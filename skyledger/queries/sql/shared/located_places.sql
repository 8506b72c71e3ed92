-- Each place at its newest coordinates, numbered in name order.
SELECT *, row_number() OVER (ORDER BY city, country) AS place
FROM (
    SELECT city, country, latitude, longitude
    FROM ranked_readings
    QUALIFY age = min(age) OVER (PARTITION BY city, country)
)
