WITH opened AS (
    SELECT city, timestamp,
        timestamp > lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) + INTERVAL 30 MINUTE
            AS opens
    FROM decoded_messages
    WHERE city IS NOT NULL AND arrived_at BETWEEN timestamp AND timestamp + INTERVAL 600 SECOND
)
SELECT city, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY timestamp) AS nth FROM opened
)
GROUP BY city, nth
