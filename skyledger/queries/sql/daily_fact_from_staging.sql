SELECT
    city, observation_time::DATE AS date,
    temperature AS avg_temp, temperature AS min_temp, temperature AS max_temp,
    humidity::DOUBLE AS avg_humidity, pressure::DOUBLE AS avg_pressure,
    wind_speed AS avg_wind_speed, wind_speed AS max_wind_speed,
    weather_description AS dominant_condition, 1::BIGINT AS observations_count,
    t.title AS temperature_category, h.title AS humidity_category
FROM staged_readings
JOIN temperature_bands t ON temperature >= t.low AND temperature < t.high
JOIN humidity_bands h ON humidity >= h.low AND humidity < h.high
