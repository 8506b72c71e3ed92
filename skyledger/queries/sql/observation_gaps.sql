SELECT *, epoch_us(gap_end) // 3600000000 - epoch_us(gap_start) // 3600000000 - 1 AS missing_hours
FROM (
    SELECT city, country,
        lag(timestamp) OVER (PARTITION BY city, country ORDER BY timestamp) AS gap_start,
        timestamp AS gap_end
    FROM raw_weather
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
