-- uses: ranked_scores
SELECT
    patient_id, list_rank, event_time, kafka_timestamp, aqi, pm25, ozone, temperature_c, humidity,
    weather_risk_score, final_risk_score, final_risk_level
FROM ranked_scores
WHERE list_rank <= 200
