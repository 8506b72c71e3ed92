-- Stored readings with `age`: the lower, the newer. Ties go by load time, then table order.
SELECT *, row_number() OVER (
    ORDER BY timestamp DESC, ingested_at DESC, city DESC, country DESC, latitude DESC,
        longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC,
        wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC,
        sunrise DESC, sunset DESC, timezone DESC, data_source DESC
) AS age
FROM raw_weather
