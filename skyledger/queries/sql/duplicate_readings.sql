SELECT
    city, timestamp, count(*) AS row_count,
    count(DISTINCT ingested_at) AS loads, count(DISTINCT country) AS countries,
    count(DISTINCT (
        country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
        wind_direction, clouds, weather_description, icon, sunrise, sunset, timezone
    )) AS variants
FROM raw_weather
GROUP BY 1, 2
HAVING count(*) > 1
