SELECT icon, count(*) AS row_count, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM raw_weather
WHERE NOT regexp_full_match(icon, '(01|02|03|04|09|10|11|13|50)[dn]')
GROUP BY icon
