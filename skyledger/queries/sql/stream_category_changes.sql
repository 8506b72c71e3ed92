WITH accepted AS (
    SELECT *
    FROM decoded_messages
    WHERE city IS NOT NULL AND temperature BETWEEN -50 AND 50 AND timestamp <= arrived_at
    QUALIFY (timestamp > max(timestamp) OVER (
        PARTITION BY city ORDER BY arrived_at, shard, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT city, timestamp AS changed_at,
    lag(band) OVER (PARTITION BY city ORDER BY timestamp) AS from_category, band AS to_category,
    temperature
FROM accepted JOIN temperature_bands ON temperature >= low AND temperature < high
QUALIFY from_category <> to_category
