-- The usable responses of the runs in which none breaks an ingest rule.
SELECT *
FROM decoded_responses
WHERE reason IS NULL
QUALIFY bool_and(
    city IS NOT NULL AND temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100
) OVER (PARTITION BY run_at)
