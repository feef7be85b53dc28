SELECT
    row_number() OVER (
        ORDER BY alert_time DESC, patient_id, location_id, age, has_asthma, has_copd, uses_oxygen,
            ehr_risk_score, weather_risk_score, final_risk_score, aqi, pm25, ozone
    )::INT AS list_rank,
    alert_time,
    strftime(timezone('America/Chicago', alert_time), '%Y-%m-%d %H:%M:%S') AS alert_time_local,
    patient_id, location_id, age, has_asthma, has_copd, uses_oxygen,
    ehr_risk_score, weather_risk_score, final_risk_score, aqi, pm25, ozone
FROM alert_log
QUALIFY list_rank <= 500
