SELECT date, avg_temp, min_temp, max_temp, avg_humidity, 0::DOUBLE AS total_precipitation
FROM described_days
WHERE city = 'Tessovra' AND date BETWEEN DATE '2026-01-29' AND DATE '2026-02-28'
ORDER BY date
