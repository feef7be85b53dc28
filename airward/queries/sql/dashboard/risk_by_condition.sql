-- uses: current_scores, build_patient_features
SELECT
    ['Neither', 'Asthma', 'COPD', 'Asthma + COPD'][1 + has_asthma + 2 * has_copd] AS condition_label,
    final_risk_level,
    count(*) AS patient_count,
    round(sum(final_risk_score::DECIMAL(24, 8)) * 100 / count(*)) / 100 AS avg_score
FROM current_scores JOIN build_patient_features USING (patient_id)
GROUP BY ALL
