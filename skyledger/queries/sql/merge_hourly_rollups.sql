SELECT
    city, date, hour,
    sum(avg_temperature * record_count) / nullif(sum(record_count), 0) AS avg_temperature,
    sum(avg_humidity * record_count) / nullif(sum(record_count), 0) AS avg_humidity,
    sum(total_precipitation) AS total_precipitation,
    sum(wind_speed_avg * record_count) / nullif(sum(record_count), 0) AS wind_speed_avg,
    list_sort(list_distinct(flatten(list(weather_conditions)))) AS weather_conditions,
    sum(record_count)::BIGINT AS record_count, max(created_at) AS created_at
FROM rollup_fragments
GROUP BY 1, 2, 3
