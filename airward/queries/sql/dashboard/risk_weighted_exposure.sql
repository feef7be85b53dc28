-- uses: weather_by_location, current_scores
SELECT (row_number() OVER (ORDER BY exposure_score DESC NULLS LAST, location_id))::INT AS list_rank, *
FROM (
    SELECT
        location_id, avg_aqi, avg_pm25,
        count(*) AS patient_count,
        (avg_aqi::DECIMAL(18, 1) * count(*))::DOUBLE AS exposure_score
    FROM weather_by_location JOIN current_scores USING (location_id)
    GROUP BY location_id, avg_aqi, avg_pm25
)
QUALIFY list_rank <= 15
