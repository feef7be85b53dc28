-- uses: weather_events_decoded, weather_risk_bands, features_by_build
SELECT
    build, event.*, patient_id, ehr_risk_score, weather_risk_score,
    least(ehr_risk_score * weather_risk_score / 20, 12) AS interaction,
    has_asthma * ozone_score + greatest(has_copd, has_emphysema, has_chronic_bronchitis) * particulate_score AS bonus,
    ehr_risk_score + weather_risk_score + interaction + bonus AS final_risk_score,
    CASE WHEN final_risk_score >= 18 THEN 'high' WHEN final_risk_score >= 8 THEN 'medium'
        ELSE 'low' END AS final_risk_level
FROM weather_events_decoded AS event
JOIN weather_risk_bands USING (kafka_partition, kafka_offset, location_id)
JOIN features_by_build USING (location_id)
WHERE layout = 'modern' AND in_cohort
