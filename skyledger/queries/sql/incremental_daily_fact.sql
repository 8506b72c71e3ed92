WITH touched AS (
    SELECT city, timestamp::DATE AS date,
        count(*) FILTER (ingested_at <= TIMESTAMPTZ '2026-02-26 06:00:00Z') AS previous_count
    FROM raw_weather
    GROUP BY 1, 2
    HAVING previous_count < count(*)
)
SELECT * FROM described_days JOIN touched USING (city, date)
