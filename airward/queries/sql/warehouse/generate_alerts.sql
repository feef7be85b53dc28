-- uses: current_scores, build_patient_features, last_arrival
SELECT
    patient_id, (FROM last_arrival) AS alert_time, event_time, latest.location_id, final_risk_score, ehr_risk_score,
    weather_risk_score, aqi, pm25, ozone, age, has_asthma, has_copd, uses_oxygen
FROM current_scores AS latest
JOIN build_patient_features USING (patient_id)
ANTI JOIN (FROM alert_log WHERE alert_time >= (FROM last_arrival) - INTERVAL 24 HOURS) USING (patient_id)
WHERE final_risk_level = 'high'
