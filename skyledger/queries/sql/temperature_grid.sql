WITH fresh AS (
    SELECT latitude, longitude, temperature
    FROM ranked_readings
    WHERE timestamp > TIMESTAMPTZ '2026-02-28 11:30:00Z' AND temperature BETWEEN -50 AND 50
    QUALIFY age = min(age) OVER (PARTITION BY city, country)
), nodes AS (
    SELECT *, unnest(range(-720, 720)) AS lon_index
    FROM fresh JOIN range(-360, 361) parallels(lat_index) ON abs(lat_index / 4 - latitude) <= 0.5
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(lat_index / 4 - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lat_index / 4))
            * pow(sin(radians(lon_index / 4 - longitude) / 2), 2)
    ))) AS km
    FROM nodes
)
SELECT lat_index::INT AS lat_index, lon_index::INT AS lon_index, count(*) AS places,
    sum(temperature / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature
FROM measured
WHERE km <= 50
GROUP BY 1, 2
