WITH runs AS (
    SELECT
        run_at, count(*) AS responses,
        count(*) FILTER (reason = 'transport_error') AS transport_errors,
        count(*) FILTER (reason = 'http_error') AS http_errors,
        count(*) FILTER (reason NOT LIKE '%error') AS bad_payloads,
        count(*) FILTER (reason IS NULL) AS usable,
        count(*) FILTER (reason IS NULL AND (
            city IS NULL OR abs(temperature) > 50 OR humidity NOT BETWEEN 0 AND 100
        )) AS breaches
    FROM decoded_responses
    GROUP BY run_at
)
SELECT *,
    (
        SELECT count(*) FROM (
            SELECT city, country FROM poll_locations WHERE city IS NOT NULL AND country IS NOT NULL
            EXCEPT
            SELECT city, country FROM provider_responses p WHERE p.run_at = runs.run_at
        )
    ) AS missed_locations,
    CASE WHEN usable = 0 THEN 'empty' WHEN breaches > 0 THEN 'blocked' ELSE 'passed' END AS status
FROM runs
