-- One row per place and timestamp: the one loaded last.
SELECT * EXCLUDE (age)
FROM ranked_readings
QUALIFY age = min(age) OVER (PARTITION BY city, country, timestamp)
