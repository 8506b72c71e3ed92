SELECT
    city, country,
    CASE WHEN wind_direction NOT BETWEEN 1 AND 360 THEN 'unknown'
        ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_direction + 22) // 45 + 1]
    END AS sector,
    count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY city, country) AS share,
    avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed
FROM raw_weather
GROUP BY 1, 2, 3
