SELECT
    date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
    count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 600) AS on_time, count(*) FILTER (delay > 600) AS late,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay FROM decoded_messages)
GROUP BY 1
