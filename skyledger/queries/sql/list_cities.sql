SELECT city FROM raw_weather GROUP BY city ORDER BY city
