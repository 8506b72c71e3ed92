WITH RECURSIVE filled(place, temperature, fill_round) USING KEY (place) AS (
    SELECT place, avg(temperature), 0
    FROM raw_weather JOIN located_places USING (city, country)
    WHERE timestamp > TIMESTAMPTZ '2026-02-28 11:30:00Z' AND temperature BETWEEN -50 AND 50
    GROUP BY place
    UNION ALL
    SELECT d.neighbour, avg(f.temperature), max(f.fill_round) + 1
    FROM recurring.filled f JOIN place_distances d ON d.place = f.place
    WHERE d.neighbour NOT IN (SELECT place FROM recurring.filled)
    GROUP BY d.neighbour
)
SELECT city, country, temperature, fill_round FROM located_places LEFT JOIN filled USING (place)
