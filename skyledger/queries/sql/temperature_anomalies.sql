SELECT d.city, date, avg_temp, normal_temp, avg_temp - normal_temp AS anomaly
FROM (
    SELECT city, timestamp::DATE AS date, avg(temperature) AS avg_temp
    FROM raw_weather
    WHERE temperature BETWEEN -50 AND 50
    GROUP BY 1, 2
) d
LEFT JOIN monthly_normals n ON n.city = d.city AND month_of_year = month(date)
