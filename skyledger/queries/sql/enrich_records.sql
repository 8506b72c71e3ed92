SELECT
    batch_id, record_no, city, temperature, timestamp, sunrise, sunset,
    temperature * 9 / 5 + 32 AS temperature_f,
    (timestamp > sunrise)::INT + (timestamp < sunset)::INT = 2 AS is_daytime,
    (SELECT band FROM temperature_bands WHERE temperature >= low AND temperature < high)
        AS temp_category
FROM timed_records
