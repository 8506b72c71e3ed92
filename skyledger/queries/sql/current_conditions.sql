SELECT city, temperature, feels_like, humidity, pressure, wind_speed, weather_description,
    timestamp AS observation_time, sunrise, sunset
FROM ranked_readings
WHERE timestamp > TIMESTAMPTZ '2026-02-28 11:30:00Z'
QUALIFY age = min(age) OVER (PARTITION BY city)
