-- The mean archived temperature per city and calendar month, given at least 20 days.
SELECT city, month(date) AS month_of_year, avg(avg_temp) AS normal_temp
FROM distinct_days
GROUP BY ALL
HAVING count(*) >= 20
