SELECT
    data_source, (year(timestamp) * 100 + month(timestamp))::INTEGER AS month, rule, column_name,
    count(*) FILTER (broken) AS failures, count(*) AS readings
FROM (
    SELECT data_source, timestamp,
        unnest(['between', 'between', 'between', 'accepted_values']) AS rule,
        unnest(['temperature', 'humidity', 'pressure', 'icon']) AS column_name,
        unnest([
            temperature NOT BETWEEN -50 AND 50,
            humidity NOT BETWEEN 0 AND 100,
            pressure NOT BETWEEN 850 AND 1100,
            NOT regexp_full_match(icon, '(01|02|03|04|09|10|11|13|50)[dn]')
        ]) AS broken
    FROM raw_weather
)
GROUP BY 1, 2, 3, 4
