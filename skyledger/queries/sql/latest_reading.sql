SELECT city, temperature, feels_like, humidity, pressure, wind_speed, weather_description,
    timestamp AS observation_time, sunrise, sunset
FROM ranked_readings
QUALIFY age = min(age) OVER (PARTITION BY city)
