SELECT city, date, avg_temp,
    list_reduce(so_far, lambda smooth, next: 0.1 * next + 0.9 * smooth) AS smoothed_temp
FROM (SELECT *, list(avg_temp) OVER (PARTITION BY city ORDER BY date) AS so_far FROM distinct_days)
