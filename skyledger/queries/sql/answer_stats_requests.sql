SELECT
    request_id, city, count(DISTINCT timestamp::DATE) AS days_analyzed,
    printf('%.2f', avg(temperature))::DOUBLE AS avg_temperature,
    arg_min(timestamp, (temperature, timestamp))::DATE AS coldest_day,
    arg_min(timestamp, (-temperature, timestamp))::DATE AS warmest_day,
    count(*) FILTER (contains(weather_description, 'rain')) AS rainy_days
FROM (SELECT DISTINCT * FROM api_requests WHERE route = 'stats')
JOIN raw_weather USING (city)
WHERE timestamp > requested_at - INTERVAL 30 DAY AND timestamp <= requested_at
GROUP BY 1, 2
