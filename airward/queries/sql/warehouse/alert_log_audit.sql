SELECT
    patient_id,
    count(*) AS alert_count,
    min(alert_time) AS first_alert,
    max(alert_time) AS last_alert,
    max(final_risk_score) AS peak_score,
    count(*) FILTER (gap <= 86400000000) AS too_soon,
    min(gap) // 60000000 AS shortest_gap_minutes
FROM (
    SELECT *, epoch_us(alert_time) - lag(epoch_us(alert_time)) OVER (PARTITION BY patient_id ORDER BY alert_time) AS gap
    FROM alert_log
    WHERE patient_id IS NOT NULL
)
GROUP BY ALL
