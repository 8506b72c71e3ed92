SELECT request_id, date, avg_temp, min_temp, max_temp, avg_humidity,
    0::DOUBLE AS total_precipitation
FROM (SELECT DISTINCT * FROM api_requests WHERE route = 'history')
JOIN described_days USING (city)
WHERE date BETWEEN coalesce(start_date, requested_at::DATE - 30)
    AND coalesce(end_date, requested_at::DATE)
