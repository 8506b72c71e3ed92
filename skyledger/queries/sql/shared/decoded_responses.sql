-- Every response with its reading's columns, and the `reason` why it is unusable, if it is.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM provider_responses
), typed AS (
    SELECT *,
        [CASE WHEN json_type(body, path) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(body, path)::DOUBLE END
            FOR path IN ['$.coord.lat', '$.coord.lon', '$.main.temp', '$.main.feels_like',
                '$.wind.speed', '$.rain."1h"', '$.snow."1h"']] AS numbers,
        [CASE WHEN json_type(body, path) IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(body, path) AS INTEGER) END
            FOR path IN ['$.main.humidity', '$.main.pressure', '$.clouds.all', '$.timezone',
                '$.wind.deg']] AS integers,
        [CASE WHEN json_type(body, path) IN ('UBIGINT', 'BIGINT')
            THEN json_extract_string(body, path)::HUGEINT END
            FOR path IN ['$.dt', '$.sys.sunrise', '$.sys.sunset']] AS epochs,
        [CASE WHEN json_type(body, path) = 'VARCHAR' THEN json_extract_string(body, path) END
            FOR path IN ['$.weather[0].description', '$.weather[0].icon']] AS texts
    FROM bodies
), timed AS (
    SELECT *, [
        CASE WHEN s BETWEEN 0 AND 253402300799 THEN to_timestamp(s::BIGINT) END FOR s IN epochs
    ] AS instants
    FROM typed
)
SELECT
    response_id, run_at, fetched_at, city, country,
    numbers[1] AS latitude, numbers[2] AS longitude,
    numbers[3] AS temperature, numbers[4] AS feels_like,
    integers[1] AS humidity, integers[2] AS pressure,
    numbers[5] AS wind_speed, coalesce(integers[5], 0) AS wind_direction, integers[3] AS clouds,
    texts[1] AS weather_description, texts[2] AS icon,
    instants[1] AS timestamp, instants[2] AS sunrise, instants[3] AS sunset,
    integers[4] AS timezone, 'openweathermap' AS data_source,
    coalesce(numbers[6], 0) AS rain_mm, coalesce(numbers[7], 0) AS snow_mm,
    CASE
        WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_extract(body, '$.weather')::VARCHAR = '[]' THEN 'no_condition'
        WHEN list_count(numbers[:5]) + list_count(integers[:4]) + list_count(epochs)
            + list_count(texts) < 14 THEN 'bad_field'
        WHEN list_count(instants) < 3 THEN 'bad_time'
    END AS reason
FROM timed
