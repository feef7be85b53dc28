-- uses: patient_listing, build_patient_features, patient_history, patient_trend_7d, pollutant_trend_by_location
WITH worst AS (FROM patient_listing ORDER BY final_risk_score DESC, patient_id LIMIT 1),
listed AS (
    SELECT 'list' AS request_name, * FROM patient_listing
    WHERE final_risk_level IN ('medium', 'low')
        AND city = (SELECT city FROM build_patient_features GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
    UNION ALL
    SELECT 'search', * FROM patient_listing
    WHERE contains(lower(patient_id), (SELECT lower(trim(left(patient_id, 2))) FROM worst))
),
answers AS (
    SELECT *, row_number() OVER (PARTITION BY request_name ORDER BY final_risk_score DESC, patient_id) AS list_rank
    FROM listed
    QUALIFY list_rank <= if(request_name = 'list', 1000, 50)
    UNION ALL BY NAME
    SELECT 'history' AS request_name, * FROM patient_history SEMI JOIN worst USING (patient_id)
    UNION ALL BY NAME
    SELECT 'trend' AS request_name, point_number AS list_rank, *
    FROM patient_trend_7d SEMI JOIN worst USING (patient_id)
    UNION ALL BY NAME
    SELECT
        'location' AS request_name, row_number() OVER (ORDER BY hour_start) AS list_rank, location_id,
        hour_start AS event_time, avg_aqi AS aqi, avg_pm25 AS pm25, avg_ozone AS ozone
    FROM pollutant_trend_by_location SEMI JOIN worst USING (location_id)
)
SELECT
    request_name, list_rank::INT AS list_rank, patient_id, location_id, event_time, aqi::DOUBLE AS aqi, pm25, ozone,
    weather_risk_score, final_risk_score, final_risk_level, city, ehr_risk_score
FROM answers
