WITH stored AS (
    SELECT city, country, max(timestamp) AS last_reading,
        count(DISTINCT date_trunc('hour', timestamp)) FILTER (
            timestamp > TIMESTAMPTZ '2026-01-29 12:30:00Z'
            AND timestamp <= TIMESTAMPTZ '2026-02-28 12:30:00Z'
        ) AS covered
    FROM raw_weather
    GROUP BY 1, 2
), entries AS (
    SELECT DISTINCT city, country, true AS on_list
    FROM poll_locations
    WHERE city IS NOT NULL AND country IS NOT NULL
)
SELECT
    city, country, coalesce(on_list, false) AS listed, last_reading,
    CASE
        WHEN last_reading IS NULL THEN 'never'
        WHEN last_reading > TIMESTAMPTZ '2026-02-28 11:30:00Z' THEN 'current'
        WHEN last_reading >= TIMESTAMPTZ '2026-02-27 00:00:00Z' THEN 'recent'
        ELSE 'stale'
    END AS status,
    coalesce(covered, 0) AS hours_covered
FROM stored FULL JOIN entries USING (city, country)
