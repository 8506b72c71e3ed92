SELECT city, temperature AS current_temp, humidity AS current_humidity,
    pressure AS current_pressure, wind_speed AS current_wind_speed, timestamp AS last_updated
FROM ranked_readings
WHERE timestamp > TIMESTAMPTZ '2026-02-28 11:30:00Z'
QUALIFY age = min(age) OVER (PARTITION BY city)
