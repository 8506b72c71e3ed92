SELECT city, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed
FROM decoded_messages
GROUP BY city
