SELECT * EXCLUDE (response_id, run_at, fetched_at, rain_mm, snow_mm, reason), run_at AS ingested_at
FROM admitted_responses
WHERE country IS NOT NULL
