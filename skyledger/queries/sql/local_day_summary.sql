SELECT
    city, country, (timestamp + to_seconds(timezone))::DATE AS local_date, count(*) AS readings,
    min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg(temperature) FILTER (timestamp > sunrise AND timestamp < sunset) AS day_temp,
    avg(temperature) FILTER (timestamp <= sunrise OR timestamp >= sunset) AS night_temp
FROM raw_weather
GROUP BY 1, 2, 3
