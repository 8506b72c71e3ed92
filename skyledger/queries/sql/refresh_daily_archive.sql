WITH extras AS (
    SELECT
        city, timestamp::DATE AS date,
        arg_min(sunrise, age) AS sunrise_time, arg_min(sunset, age) AS sunset_time,
        max(contains(weather_description, 'rain'))::INT AS days_with_rain,
        max(contains(weather_description, 'snow'))::INT AS days_with_snow,
        max(contains(weather_description, 'storm'))::INT AS days_with_storm
    FROM ranked_readings
    GROUP BY 1, 2
)
SELECT
    city, date, avg_temp, min_temp, max_temp, 0::DOUBLE AS total_precipitation, avg_humidity,
    avg_wind_speed, sunrise_time, sunset_time, dominant_condition AS weather_conditions,
    days_with_rain, days_with_snow, days_with_storm,
    TIMESTAMPTZ '2026-02-28 12:30:00Z' AS updated_at
FROM described_days JOIN extras USING (city, date)
UNION ALL
SELECT * FROM distinct_days ANTI JOIN extras USING (city, date)
