WITH bodies AS (
    SELECT response_id, run_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM provider_responses
    WHERE http_status < 400
), members AS (
    SELECT response_id, run_at, m.key AS path, m.type, m.value
    FROM bodies, json_each(body) m
    WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT response_id, run_at, path, type FROM members
    UNION ALL
    SELECT response_id, run_at, members.path || '.' || m.key, m.type
    FROM members, json_each(members.value) m
    WHERE members.type = 'OBJECT'
)
SELECT
    path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(type) END AS json_type,
    count(DISTINCT response_id) AS responses, min(run_at) AS first_run, max(run_at) AS last_run
FROM fields
GROUP BY 1, 2
