SELECT
    strftime(timestamp, '%Y%m')::INT AS month,
    count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_expired,
    min(timestamp) FILTER (kept) AS oldest_kept
FROM (
    SELECT timestamp, timestamp + INTERVAL 2 YEAR > TIMESTAMPTZ '2026-02-28 12:30:00Z' AS kept
    FROM raw_weather
)
GROUP BY 1
