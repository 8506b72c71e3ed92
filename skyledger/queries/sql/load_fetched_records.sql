SELECT
    * EXCLUDE (batch_id, record_no)
        REPLACE (coalesce(data_source, 'openweathermap') AS data_source),
    TIMESTAMPTZ '2026-02-28 12:30:00Z' AS ingested_at
FROM timed_records
WHERE COLUMNS(* EXCLUDE (data_source)) IS NOT NULL
    AND clouds BETWEEN 0 AND 255
    AND pressure BETWEEN 0 AND 65535
    AND wind_direction BETWEEN 0 AND 65535
    AND batch_id NOT IN (
        SELECT batch_id FROM fetched_records
        WHERE city IS NULL OR abs(temperature) > 50 OR humidity NOT BETWEEN 0 AND 100
    )
