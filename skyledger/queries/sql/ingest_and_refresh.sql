SELECT
    city, timestamp::DATE AS date, hour(timestamp)::INT AS hour,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    0::DOUBLE AS total_precipitation, avg(wind_speed) AS wind_speed_avg,
    list_sort(list(DISTINCT weather_description)) AS weather_conditions, count(*) AS record_count
FROM (SELECT * FROM raw_weather UNION ALL BY NAME SELECT * FROM admitted_responses)
WHERE timestamp::DATE IN (SELECT timestamp::DATE FROM admitted_responses)
GROUP BY 1, 2, 3
