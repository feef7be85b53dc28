-- uses: last_run_alerts
SELECT row_number() OVER (
    ORDER BY final_risk_score DESC, patient_id, location_id, ehr_risk_score, weather_risk_score, aqi, age, flag_text
)::INT AS list_rank, *
FROM (
    SELECT
        patient_id, location_id, final_risk_score, ehr_risk_score, weather_risk_score, aqi, age,
        coalesce(nullif(concat_ws(
            '+', if(has_asthma = 1, 'asthma', NULL), if(has_copd = 1, 'COPD', NULL), if(uses_oxygen = 1, 'O2', NULL)
        ), ''), 'none') AS flag_text
    FROM last_run_alerts
)
QUALIFY list_rank <= 5
