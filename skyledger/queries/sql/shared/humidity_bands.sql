-- The humidity bands, each from `low` up to but not including `high`.
SELECT *
FROM (VALUES
    ('Dry', '-inf'::DOUBLE, 30), ('Comfortable', 30, 60), ('Humid', 60, 'inf'::DOUBLE)
) bands(title, low, high)
