WITH RECURSIVE moments AS (
    SELECT DISTINCT ON (patient_id, kafka_timestamp)
        patient_id, kafka_timestamp AS alert_time, event_id, event_time, location_id, final_risk_score
    FROM score_history
    WHERE final_risk_level = 'high'
    ORDER BY final_risk_score DESC, event_id DESC
),
raised AS (
    SELECT patient_id, min(alert_time) AS alert_time FROM moments GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(moments.alert_time)
    FROM raised JOIN moments USING (patient_id)
    WHERE moments.alert_time > raised.alert_time + INTERVAL 24 HOURS
    GROUP BY patient_id
)
SELECT * FROM moments SEMI JOIN raised USING (patient_id, alert_time)
