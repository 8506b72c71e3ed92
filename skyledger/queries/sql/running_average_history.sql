SELECT DISTINCT
    date_trunc('hour', arrived_at) AS batch_hour, city,
    avg(temperature) OVER so_far AS avg_temperature, avg(humidity) OVER so_far AS avg_humidity,
    avg(wind_speed) OVER so_far AS avg_wind_speed, count(*) OVER so_far AS messages
FROM decoded_messages
WINDOW so_far AS (PARTITION BY city ORDER BY date_trunc('hour', arrived_at))
