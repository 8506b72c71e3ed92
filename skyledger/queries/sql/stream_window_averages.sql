SELECT city, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start, count(*) AS messages,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed
FROM decoded_messages
WHERE city IS NOT NULL AND arrived_at BETWEEN timestamp AND timestamp + INTERVAL 600 SECOND
GROUP BY 1, 2
