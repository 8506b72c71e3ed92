WITH streamed AS (
    SELECT city, date_trunc('hour', timestamp) AS hour_start, count(*) AS n, avg(temperature) AS t
    FROM decoded_messages
    WHERE city IS NOT NULL AND temperature IS NOT NULL
    GROUP BY 1, 2
), stored AS (
    SELECT city, date_trunc('hour', timestamp) AS hour_start, count(*) AS n, avg(temperature) AS t
    FROM raw_weather
    GROUP BY 1, 2
)
SELECT
    city, hour_start, coalesce(streamed.n, 0) AS stream_count, coalesce(stored.n, 0) AS store_count,
    streamed.t AS stream_temp, stored.t AS store_temp, streamed.t - stored.t AS difference
FROM streamed FULL JOIN stored USING (city, hour_start)
WHERE hour_start BETWEEN (SELECT date_trunc('hour', min(arrived_at)) FROM weather_messages)
    AND (SELECT max(arrived_at) FROM weather_messages)
