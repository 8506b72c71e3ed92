SELECT
    city, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested,
    (
        SELECT r.city
        FROM raw_weather r
        WHERE lower(nfc_normalize(trim(r.city, ' '))) = lower(nfc_normalize(trim(q.city, ' ')))
        GROUP BY 1
        ORDER BY count(*) DESC, 1
        LIMIT 1
    ) AS suggested_city
FROM api_requests q
WHERE city <> '' AND city NOT IN (SELECT city FROM raw_weather)
GROUP BY 1
