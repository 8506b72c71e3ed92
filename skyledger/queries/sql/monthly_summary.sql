SELECT
    month, ['city', 'country', NULL, 'all'][grouping(country, city) + 1] AS level, country, city,
    count(*) AS readings, count(DISTINCT (city, country)) AS places,
    count(DISTINCT timestamp::DATE) AS days_observed, avg(temperature) AS avg_temp,
    min(temperature) AS min_temp, max(temperature) AS max_temp, avg(humidity) AS avg_humidity
FROM (SELECT *, strftime(timestamp, '%Y%m')::INT AS month FROM raw_weather)
GROUP BY month, ROLLUP (country, city)
