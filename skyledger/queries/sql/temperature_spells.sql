WITH extreme AS (
    SELECT *, CASE WHEN avg_temp < 0 THEN 'Freezing' ELSE 'Hot' END AS category
    FROM distinct_days
    WHERE avg_temp < 0 OR avg_temp >= 30
), starts AS (
    SELECT city, category, date AS start_date
    FROM extreme d
    ANTI JOIN extreme e ON e.city = d.city AND e.category = d.category AND e.date = d.date - 1
)
SELECT d.city, start_date, max(date) AS end_date, d.category, count(*) AS days,
    CASE WHEN d.category = 'Hot' THEN max(max_temp) ELSE min(min_temp) END AS extreme_temp
FROM extreme d
ASOF JOIN starts s ON d.city = s.city AND d.date >= s.start_date
GROUP BY d.city, start_date, d.category
HAVING count(*) >= 3
