-- uses: levels_a_day_ago, last_arrival
SELECT
    patient_id, location_id, final_risk_score, from_level, last_alert_time,
    coalesce(last_alert_time >= (FROM last_arrival) - INTERVAL 24 HOURS, false) AS alerted_24h
FROM levels_a_day_ago
LEFT JOIN (SELECT patient_id, max(alert_time) AS last_alert_time FROM alert_log GROUP BY ALL) USING (patient_id)
WHERE final_risk_level = 'high' AND from_level <> 'high'
