WITH RECURSIVE frozen AS (
    SELECT *, row_number() OVER (ORDER BY date, place) AS member
    FROM (
        SELECT place, city, country, timestamp::DATE AS date, avg(temperature) AS avg_temp
        FROM raw_weather JOIN located_places USING (city, country)
        WHERE temperature BETWEEN -50 AND 50
        GROUP BY ALL
    )
    WHERE avg_temp < 0
), links AS (
    SELECT a.member, b.member AS other
    FROM frozen a JOIN frozen b ON a.place = b.place AND abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.member, b.member
    FROM frozen a
    JOIN place_distances d ON d.place = a.place
    JOIN frozen b ON b.place = d.neighbour AND b.date = a.date
), reached(member, origin) AS (
    SELECT member, member FROM frozen ANTI JOIN (FROM links WHERE other < member) USING (member)
    UNION
    SELECT other, origin FROM reached JOIN links USING (member) WHERE other > origin
)
SELECT
    min(date) AS start_date, arg_min(city, member) AS city, arg_min(country, member) AS country,
    max(date) AS end_date, count(DISTINCT place) AS places, count(*) AS place_days,
    min(avg_temp) AS lowest_avg_temp
FROM frozen JOIN (SELECT member, min(origin) AS origin FROM reached GROUP BY 1) USING (member)
GROUP BY origin
