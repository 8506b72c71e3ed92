WITH counted AS (
    SELECT [
        count(*) - count(city),
        (SELECT count(*) FROM (SELECT 1 FROM staged_readings GROUP BY city HAVING count(city) > 1)),
        count(*) - count(temperature),
        count(*) FILTER (abs(temperature) >= 50),
        count(*) - count(humidity),
        count(*) FILTER (humidity NOT BETWEEN 0 AND 100)
    ] AS counts
    FROM staged_readings
)
SELECT
    unnest(['not_null', 'unique', 'not_null', 'between', 'not_null', 'between']) AS rule,
    unnest(['city', 'city', 'temperature', 'temperature', 'humidity', 'humidity']) AS column_name,
    unnest(counts) AS failures, unnest(counts) = 0 AS passed
FROM counted
