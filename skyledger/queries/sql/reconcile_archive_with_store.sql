SELECT
    d.city, d.date, d.avg_temp AS archived_temp, avg(r.temperature) AS observed_temp,
    count(*) AS readings, observed_temp - archived_temp AS difference
FROM distinct_days d
JOIN raw_weather r ON r.city = d.city AND r.timestamp::DATE = d.date
GROUP BY 1, 2, 3
