WITH standing AS (
    SELECT d.city, d.date, d.min_temp, d.max_temp, min(e.min_temp) AS low, max(e.max_temp) AS high
    FROM distinct_days d
    JOIN distinct_days e ON e.city = d.city AND month(e.date) = month(d.date) AND e.date < d.date
    GROUP BY ALL
    HAVING count(*) >= 28
)
SELECT city, date, 'high' AS kind, max_temp AS temperature, high AS previous_record
FROM standing
WHERE max_temp > high
UNION ALL
SELECT city, date, 'low', min_temp, low FROM standing WHERE min_temp < low
