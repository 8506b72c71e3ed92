SELECT
    city, (year(date) * 100 + month(date))::INTEGER AS month, count(*) AS days,
    sum(greatest(18 - avg_temp, 0)) AS heating_degree_days,
    sum(greatest(avg_temp - 18, 0)) AS cooling_degree_days
FROM distinct_days
GROUP BY 1, 2
