-- uses: current_scores
SELECT
    final_risk_level,
    list_position(['high', 'medium', 'low'], final_risk_level) AS level_order,
    count(*) AS patient_count,
    100 * patient_count / (SELECT count(*) FROM current_scores) AS percent_of_all
FROM current_scores
GROUP BY final_risk_level
