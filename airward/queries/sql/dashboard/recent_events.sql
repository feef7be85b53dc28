SELECT
    row_number() OVER (
        ORDER BY event_time DESC NULLS LAST, event_id DESC, kafka_timestamp DESC, final_risk_score DESC, patient_id DESC
    )::INT AS list_rank,
    event_time,
    strftime(timezone('America/Chicago', event_time), '%Y-%m-%d %H:%M:%S') AS event_time_local,
    strftime(timezone('America/Chicago', kafka_timestamp), '%Y-%m-%d %H:%M:%S') AS kafka_time_local,
    location_id, aqi, pm25, ozone, temperature_c, weather_risk_score, final_risk_score, final_risk_level
FROM score_history
QUALIFY list_rank <= 200
