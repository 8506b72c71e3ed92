WITH places AS (
    SELECT city, country, lower(nfc_normalize(trim(city, ' '))) AS folded_name, count(*) AS readings
    FROM raw_weather
    GROUP BY 1, 2
)
SELECT *,
    count(DISTINCT country) OVER (PARTITION BY folded_name) AS countries,
    first(city) OVER (PARTITION BY folded_name, country ORDER BY readings DESC, city)
        AS preferred_city
FROM places
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
