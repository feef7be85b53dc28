-- uses: current_scores, build_patient_features
SELECT
    patient_id, latest.location_id, final_risk_level, final_risk_score, weather_risk_score, aqi,
    age, gender, city, state, has_asthma, has_copd, uses_oxygen, ehr_risk_score, ehr_risk_level
FROM current_scores AS latest JOIN build_patient_features USING (patient_id)
