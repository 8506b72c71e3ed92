-- The temperature bands, each from `low` up to but not including `high`.
SELECT band, upper(band[1]) || band[2:] AS title, low, high
FROM (VALUES
    ('freezing', '-inf'::DOUBLE, 0), ('cold', 0, 10), ('cool', 10, 20), ('warm', 20, 30),
    ('hot', 30, 'inf'::DOUBLE)
) bands(band, low, high)
