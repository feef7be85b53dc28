-- uses: last_day_scores
SELECT hour_start, final_risk_level, count(*) AS patients
FROM (
    SELECT hour_start, patient_id, arg_min(final_risk_level, list_rank) AS final_risk_level
    FROM last_day_scores
    GROUP BY ALL
)
GROUP BY ALL
