SELECT
    city, month(date)::INT AS month_of_year, count(*) AS days, count(DISTINCT year(date)) AS years,
    avg(avg_temp) AS normal_temp,
    quantile_cont(avg_temp, 0.1) AS p10_temp, quantile_cont(avg_temp, 0.9) AS p90_temp,
    min(min_temp) AS record_low, max(max_temp) AS record_high,
    avg((days_with_rain > 0)::INT) AS rain_share
FROM distinct_days
GROUP BY 1, 2
