WITH observed AS (
    SELECT city, country, date_trunc('hour', timestamp) AS hour_start, avg(temperature) AS t
    FROM raw_weather
    WHERE temperature BETWEEN -50 AND 50
    GROUP BY 1, 2, 3
), bridges AS (
    SELECT *, lead(t) OVER w AS next_t, date_diff('hour', hour_start, lead(hour_start) OVER w) AS span
    FROM observed
    WINDOW w AS (PARTITION BY city, country ORDER BY hour_start)
)
SELECT city, country, hour_start, t AS temperature, false AS filled FROM observed
UNION ALL
SELECT city, country, hour_start + to_hours(step), t + (next_t - t) * step / span, true
FROM bridges JOIN range(1, 7) steps(step) ON step < span
WHERE span <= 7
