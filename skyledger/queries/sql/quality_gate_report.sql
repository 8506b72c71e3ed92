WITH batches AS (
    SELECT batch_id, count(*) AS records,
        count(*) FILTER (city IS NULL) AS no_city,
        count(*) FILTER (abs(temperature) > 50) AS bad_temperature,
        count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS bad_humidity
    FROM fetched_records
    GROUP BY 1
)
SELECT
    batch_id,
    unnest(['not_null', 'between', 'between']) AS rule,
    unnest(['city', 'temperature', 'humidity']) AS column_name,
    unnest([no_city, bad_temperature, bad_humidity]) AS failures,
    unnest([no_city = 0, bad_temperature = 0, bad_humidity = 0]) AS passed,
    records, no_city + bad_temperature + bad_humidity = 0 AS batch_passed
FROM batches
