-- uses: current_scores
SELECT patient_id, event_id, event_time, location_id, final_risk_score, final_risk_level, rows_seen, peak_score
FROM current_scores
JOIN (SELECT patient_id, count(*) AS rows_seen, max(final_risk_score) AS peak_score FROM score_history GROUP BY ALL)
USING (patient_id)
