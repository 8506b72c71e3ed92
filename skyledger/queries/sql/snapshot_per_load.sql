SELECT ingested_at, city, temperature AS current_temp, humidity AS current_humidity,
    pressure AS current_pressure, wind_speed AS current_wind_speed, timestamp AS last_updated
FROM ranked_readings
WHERE timestamp > ingested_at - INTERVAL 1 HOUR
QUALIFY age = min(age) OVER (PARTITION BY ingested_at, city)
