WITH incoming AS (
    SELECT * EXCLUDE (response_id, run_at, fetched_at, rain_mm, snow_mm, reason),
        fetched_at AS ingested_at
    FROM decoded_responses
    WHERE reason IS NULL AND city IS NOT NULL AND country IS NOT NULL
        AND temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, country, timestamp ORDER BY fetched_at DESC, response_id DESC
    )
), changed AS (
    SELECT * FROM incoming ANTI JOIN distinct_readings USING (
        city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
        wind_direction, clouds, weather_description, icon, timestamp, sunrise, sunset, timezone
    )
)
SELECT *, 'kept' AS action FROM distinct_readings ANTI JOIN changed USING (city, country, timestamp)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN distinct_readings USING (city, country, timestamp)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN distinct_readings USING (city, country, timestamp)
