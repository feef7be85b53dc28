WITH known AS (
    SELECT alert.alert_time, score.*
    FROM (SELECT DISTINCT patient_id, alert_time FROM alert_log) AS alert
    JOIN score_history AS score ON score.patient_id = alert.patient_id AND kafka_timestamp <= alert_time
    QUALIFY row_number() OVER (
        PARTITION BY alert.patient_id, alert_time
        ORDER BY event_time DESC NULLS LAST, event_id DESC, kafka_timestamp DESC, final_risk_score DESC
    ) = 1
)
SELECT
    patient_id, alert_time, count(*) AS log_rows, max(logged.final_risk_score) AS logged_score,
    any_value(event_id) AS known_event_id,
    any_value(known.final_risk_score) AS known_score,
    any_value(final_risk_level) AS known_level,
    (epoch_us(alert_time) - epoch_us(any_value(kafka_timestamp))) // 60000000 AS delay_minutes,
    CASE
        WHEN known_level IS NULL THEN 'no_score'
        WHEN known_level <> 'high' THEN 'not_high'
        WHEN bool_or(
            logged.event_time IS NOT DISTINCT FROM known.event_time
            AND logged.location_id = known.location_id AND logged.final_risk_score = known.final_risk_score
        ) THEN 'confirmed'
        ELSE 'differs'
    END AS verdict
FROM alert_log AS logged LEFT JOIN known USING (patient_id, alert_time)
WHERE patient_id IS NOT NULL
GROUP BY patient_id, alert_time
