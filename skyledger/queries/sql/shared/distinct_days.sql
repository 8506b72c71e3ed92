-- One archived row per city and date: the latest revision.
SELECT *
FROM weather_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, date
    ORDER BY updated_at DESC, avg_temp DESC, min_temp DESC, max_temp DESC,
        total_precipitation DESC, avg_humidity DESC, avg_wind_speed DESC, sunrise_time DESC,
        sunset_time DESC, weather_conditions DESC, days_with_rain DESC, days_with_snow DESC,
        days_with_storm DESC
)
