WITH replies AS (
    SELECT * FROM provider_responses
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_at, city, country ORDER BY fetched_at DESC, response_id DESC
    )
), asked AS (
    SELECT DISTINCT
        unnest((SELECT list(DISTINCT run_at) FROM provider_responses)) AS run_at, city, country
    FROM poll_locations
    WHERE city IS NOT NULL AND country IS NOT NULL
)
SELECT
    run_at, city, country, city || ',' || country AS request_key,
    CASE WHEN response_id IS NULL THEN 'no_reply' WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
    http_status, CASE WHEN http_status < 400 THEN payload END AS payload
FROM asked LEFT JOIN replies USING (run_at, city, country)
