-- uses: patient_history, last_arrival
SELECT
    patient_id,
    (row_number() OVER (PARTITION BY patient_id ORDER BY list_rank DESC))::INT AS point_number,
    event_time, final_risk_score, weather_risk_score, is_fallback
FROM (
    SELECT *, NOT bool_or(in_week) OVER (PARTITION BY patient_id) AS is_fallback
    FROM (
        SELECT *, coalesce(event_time >= (FROM last_arrival) - INTERVAL 168 HOURS, false) AS in_week
        FROM patient_history
    )
)
WHERE in_week OR is_fallback
