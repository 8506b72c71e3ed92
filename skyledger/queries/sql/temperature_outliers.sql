WITH centred AS (
    SELECT city, country, timestamp, temperature, median(temperature) OVER same_day AS median_temp
    FROM distinct_readings
    WINDOW same_day AS (PARTITION BY city, country, timestamp::DATE)
    QUALIFY count(*) OVER same_day >= 8
)
SELECT *,
    median(abs(temperature - median_temp)) OVER (PARTITION BY city, country, timestamp::DATE) AS mad
FROM centred
QUALIFY abs(temperature - median_temp) > 5 * greatest(mad, 2)
