SELECT * EXCLUDE (arrived_at), strftime(timestamp, '%Y%m')::INT AS month
FROM decoded_messages
WHERE city IS NOT NULL AND timestamp IS NOT NULL
    AND coalesce(temperature, 0) BETWEEN -50 AND 50 AND coalesce(humidity, 0) BETWEEN 0 AND 100
