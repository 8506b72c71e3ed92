SELECT
    city, count(DISTINCT timestamp::DATE) AS days_analyzed,
    printf('%.2f', avg(temperature))::DOUBLE AS avg_temperature,
    min(temperature) AS min_temp, max(temperature) AS max_temp,
    first(timestamp::DATE ORDER BY temperature, timestamp) AS coldest_day,
    first(timestamp::DATE ORDER BY temperature DESC, timestamp) AS warmest_day,
    count(*) FILTER (contains(weather_description, 'rain')) AS rainy_days,
    count(DISTINCT timestamp::DATE) FILTER (contains(weather_description, 'rain')) AS rainy_dates
FROM raw_weather
WHERE timestamp > TIMESTAMPTZ '2026-01-29 12:30:00Z'
GROUP BY city
