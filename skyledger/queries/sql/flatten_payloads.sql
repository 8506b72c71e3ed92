SELECT * EXCLUDE (run_at, fetched_at, rain_mm, snow_mm, reason)
FROM decoded_responses
WHERE reason IS NULL
