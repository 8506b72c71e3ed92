WITH loaded AS (
    SELECT *, unnest(generate_series(
        TIMESTAMPTZ '2026-02-26 12:30:00Z', TIMESTAMPTZ '2026-02-28 12:30:00Z', INTERVAL 1 DAY
    )) AS read_at
    FROM ranked_readings
), covered AS (
    SELECT *, 'staging' AS relation FROM loaded WHERE timestamp::DATE >= read_at::DATE - 1
    UNION ALL
    SELECT *, 'current' FROM loaded WHERE timestamp > ingested_at - INTERVAL 1 HOUR
)
SELECT read_at, relation, city, temperature, humidity, pressure, wind_speed,
    timestamp AS observation_time
FROM covered
WHERE ingested_at <= read_at
QUALIFY age = min(age) OVER (PARTITION BY read_at, relation, city)
