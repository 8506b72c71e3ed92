WITH means AS (
    SELECT country, timestamp::DATE AS date, city, avg(temperature) AS avg_temp
    FROM raw_weather
    WHERE temperature BETWEEN -50 AND 50
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, 'warmest' AS side,
        row_number() OVER (PARTITION BY country, date ORDER BY avg_temp DESC, city) AS nth
    FROM means
    UNION ALL
    SELECT *, 'coldest', row_number() OVER (PARTITION BY country, date ORDER BY avg_temp, city)
    FROM means
)
SELECT country, date, side, nth::INT AS position, city, avg_temp FROM ranked WHERE nth <= 3
