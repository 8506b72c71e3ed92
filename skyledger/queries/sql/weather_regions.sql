WITH RECURSIVE reachable(place, other) AS (
    SELECT place, place FROM located_places
    UNION
    SELECT r.place, d.neighbour FROM reachable r JOIN place_distances d ON d.place = r.other
)
SELECT p.city, p.country, l.city AS region_city, l.country AS region_country, region_size
FROM (SELECT place, min(other) AS lowest, count(*) AS region_size FROM reachable GROUP BY 1) r
JOIN located_places p ON p.place = r.place
JOIN located_places l ON l.place = r.lowest
