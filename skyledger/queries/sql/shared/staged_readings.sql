-- Each city's newest reading since yesterday's midnight.
SELECT * EXCLUDE (age) RENAME (timestamp AS observation_time)
FROM ranked_readings
WHERE timestamp >= TIMESTAMPTZ '2026-02-27 00:00:00Z'
QUALIFY age = min(age) OVER (PARTITION BY city)
