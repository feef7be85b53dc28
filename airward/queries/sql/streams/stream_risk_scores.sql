-- uses: scored_pairs_by_build
SELECT
    event_id, event_time, kafka_timestamp, location_id,
    temperature_c, pm25, pm10, ozone, nitrogen_dioxide, aqi, humidity, wind_speed,
    patient_id, weather_risk_score, final_risk_score, final_risk_level
FROM scored_pairs_by_build
WHERE build = 'present'
