WITH present AS (
    SELECT city, country, arg_min(latitude, age) AS north, arg_min(longitude, age) AS east
    FROM ranked_readings
    GROUP BY 1, 2
)
SELECT
    city, country, latitude, longitude,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS readings,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(north - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(north)) * pow(sin(radians(east - longitude) / 2), 2)
    ))) AS distance_km
FROM raw_weather JOIN present USING (city, country)
WHERE (latitude, longitude) <> (north, east)
GROUP BY 1, 2, 3, 4, north, east
