SELECT city, country, timestamp::DATE AS date, count(*) AS hours_observed,
    sum(rain_mm) AS rain_mm, sum(snow_mm) AS snow_mm, sum(rain_mm + snow_mm) AS total_precipitation
FROM (
    SELECT * FROM decoded_responses
    WHERE reason IS NULL AND city IS NOT NULL AND country IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, country, date_trunc('hour', timestamp)
        ORDER BY timestamp DESC, fetched_at DESC, response_id DESC
    )
)
GROUP BY 1, 2, 3
