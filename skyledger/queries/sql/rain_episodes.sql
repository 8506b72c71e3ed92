WITH flagged AS (
    SELECT *, list_bool_or([
        word LIKE 'rain%' OR word LIKE 'дожд%' FOR word IN split(lower(weather_description), ' ')
    ]) AS rainy
    FROM distinct_readings
), opened AS (
    SELECT *, (lag(rainy) OVER w AND timestamp <= lag(timestamp) OVER w + INTERVAL 2 HOUR)
        IS NOT TRUE AS opens
    FROM flagged
    WINDOW w AS (PARTITION BY city, country ORDER BY timestamp)
)
SELECT city, country, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS readings, max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY city, country ORDER BY timestamp) AS episode
    FROM opened
)
WHERE rainy
GROUP BY city, country, episode
