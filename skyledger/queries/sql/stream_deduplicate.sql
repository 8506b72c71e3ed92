SELECT DISTINCT city, temperature, humidity, pressure, wind_speed, timestamp
FROM decoded_messages
WHERE city IS NOT NULL AND arrived_at BETWEEN timestamp AND timestamp + INTERVAL 7200 SECOND
