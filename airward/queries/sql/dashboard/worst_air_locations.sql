-- uses: weather_by_location
SELECT
    (row_number() OVER (ORDER BY avg_aqi DESC NULLS LAST, location_id))::INT AS list_rank,
    location_id, avg_aqi, avg_pm25
FROM weather_by_location
QUALIFY list_rank <= 15
