SELECT city, country, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS readings, temperature
FROM (
    SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY timestamp) - row_number() OVER (
        PARTITION BY city, country, temperature, humidity, pressure, wind_speed ORDER BY timestamp
    ) AS run
    FROM distinct_readings
)
GROUP BY city, country, temperature, humidity, pressure, wind_speed, run
HAVING count(*) >= 6
