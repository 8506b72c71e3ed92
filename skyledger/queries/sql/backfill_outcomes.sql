WITH faults AS (
    SELECT batch_id, record_no,
        CASE
            WHEN r.city IS NULL THEN 'not_null:city'
            WHEN r.temperature NOT BETWEEN -50 AND 50 THEN 'between:temperature'
            WHEN r.humidity NOT BETWEEN 0 AND 100 THEN 'between:humidity'
        END AS breach,
        [name FOR name IN [
            'country', 'latitude', 'longitude', 'temperature', 'feels_like', 'humidity', 'pressure',
            'wind_speed', 'wind_direction', 'clouds', 'weather_description', 'icon', 'timestamp',
            'sunrise', 'sunset', 'timezone'
        ] IF (to_json(r) ->> name) IS NULL][1] AS missing,
        CASE
            WHEN r.pressure NOT BETWEEN 0 AND 65535 THEN 'between:pressure'
            WHEN r.wind_direction NOT BETWEEN 0 AND 65535 THEN 'between:wind_direction'
            WHEN r.clouds NOT BETWEEN 0 AND 255 THEN 'between:clouds'
            WHEN t.timestamp IS NULL THEN 'valid_time:timestamp'
            WHEN t.sunrise IS NULL THEN 'valid_time:sunrise'
            WHEN t.sunset IS NULL THEN 'valid_time:sunset'
        END AS unstorable
    FROM fetched_records r JOIN timed_records t USING (batch_id, record_no)
), reasons AS (
    SELECT *, coalesce(breach, 'not_null:' || missing, unstorable) AS reason FROM faults
)
SELECT batch_id, record_no,
    CASE
        WHEN count(breach) OVER (PARTITION BY batch_id) > 0 THEN 'blocked'
        WHEN reason IS NOT NULL THEN 'quarantined'
        ELSE 'stored'
    END AS outcome,
    reason
FROM reasons
