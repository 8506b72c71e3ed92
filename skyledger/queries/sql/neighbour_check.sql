WITH hourly AS (
    SELECT place, city, country, date_trunc('hour', timestamp) AS hour_start,
        avg(temperature) AS temperature
    FROM raw_weather JOIN located_places USING (city, country)
    GROUP BY ALL
)
SELECT a.city, a.country, a.hour_start, a.temperature,
    median(b.temperature) AS neighbour_temp, count(*) AS neighbours
FROM hourly a
JOIN place_distances d ON d.place = a.place
JOIN hourly b ON b.place = d.neighbour AND b.hour_start = a.hour_start
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2 AND abs(a.temperature - neighbour_temp) > 8
