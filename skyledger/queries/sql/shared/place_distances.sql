-- The ordered pairs of places at most 50 km apart.
SELECT a.place, b.place AS neighbour, 2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
))) AS distance_km
FROM located_places a
JOIN located_places b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE a.place <> b.place AND distance_km <= 50
