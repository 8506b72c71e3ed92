SELECT request_id, q.city, temperature, feels_like, humidity, pressure, wind_speed,
    weather_description, timestamp AS observation_time, sunrise, sunset
FROM (
    SELECT request_id, q.city, min(age) AS age
    FROM api_requests q
    LEFT JOIN ranked_readings r ON r.city = q.city AND ingested_at <= requested_at
    WHERE route = 'current' AND q.city <> ''
    GROUP BY 1, 2
) q
LEFT JOIN ranked_readings USING (age)
