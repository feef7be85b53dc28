-- uses: current_scores, ranked_scores, last_arrival
SELECT current_scores.*, coalesce(earlier_level, 'new') AS from_level
FROM current_scores
LEFT JOIN (
    SELECT patient_id, arg_min(final_risk_level, list_rank) AS earlier_level
    FROM ranked_scores
    WHERE event_time < (FROM last_arrival) - INTERVAL 24 HOURS
    GROUP BY patient_id
) USING (patient_id)
