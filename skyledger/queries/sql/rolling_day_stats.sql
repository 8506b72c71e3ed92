WITH windowed AS (
    SELECT DISTINCT ON (city, country, hour_start)
        city, country, hour_start, count(*) OVER w AS readings, avg(temperature) OVER w AS avg_temp,
        min(temperature) OVER w AS min_temp, max(temperature) OVER w AS max_temp,
        avg(nullif(pressure, 0)) OVER (PARTITION BY city, country, hour_start) AS mean_pressure
    FROM (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM raw_weather)
    WINDOW w AS (PARTITION BY city, country ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
)
SELECT a.* EXCLUDE (mean_pressure), a.mean_pressure - b.mean_pressure AS pressure_change
FROM windowed a
LEFT JOIN windowed b
    ON a.city = b.city AND a.country = b.country AND b.hour_start = a.hour_start - INTERVAL 3 HOUR
