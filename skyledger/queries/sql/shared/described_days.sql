-- Each city's UTC days with their figures, commonest description and bands.
WITH counted AS (
    SELECT *, timestamp::DATE AS date,
        count(*) OVER (PARTITION BY city, timestamp::DATE, weather_description) AS alike
    FROM raw_weather
), figures AS (
    SELECT
        city, date,
        avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
        avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
        avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed,
        first(weather_description ORDER BY alike DESC, weather_description) AS dominant_condition,
        count(*) AS observations_count
    FROM counted
    GROUP BY 1, 2
)
SELECT figures.*, t.title AS temperature_category, h.title AS humidity_category
FROM figures
JOIN temperature_bands t ON avg_temp >= t.low AND avg_temp < t.high
JOIN humidity_bands h ON avg_humidity >= h.low AND avg_humidity < h.high
