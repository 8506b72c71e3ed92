SELECT
    a.city, a.country,
    row_number() OVER (PARTITION BY a.place ORDER BY distance_km, neighbour)::INT AS position,
    b.city AS neighbour_city, b.country AS neighbour_country, distance_km
FROM place_distances d
JOIN located_places a ON a.place = d.place
JOIN located_places b ON b.place = d.neighbour
QUALIFY position <= 3
