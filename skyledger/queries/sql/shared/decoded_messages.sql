-- Every message with its six fields, null where missing or mistyped.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS body
    FROM (SELECT *, try(decode(value)) AS text FROM weather_messages)
)
SELECT
    shard, msg_offset, arrived_at,
    CASE WHEN json_type(body, '$.city') = 'VARCHAR' THEN body ->> 'city' END AS city,
    CASE WHEN json_type(body, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (body ->> 'temperature')::DOUBLE END AS temperature,
    CASE WHEN json_type(body, '$.humidity') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(body ->> 'humidity' AS INTEGER) END AS humidity,
    CASE WHEN json_type(body, '$.pressure') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(body ->> 'pressure' AS INTEGER) END AS pressure,
    CASE WHEN json_type(body, '$.wind_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (body ->> 'wind_speed')::DOUBLE END AS wind_speed,
    CASE
        WHEN json_type(body, '$.timestamp') IN ('UBIGINT', 'BIGINT')
            THEN try(to_timestamp((body ->> 'timestamp')::BIGINT))
        WHEN regexp_full_match(body ->> 'timestamp',
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)
    END AS timestamp
FROM bodies
