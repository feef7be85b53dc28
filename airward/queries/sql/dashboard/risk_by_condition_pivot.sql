-- uses: risk_by_condition
SELECT
    condition_label,
    max(if(final_risk_level = 'high', patient_count, 0)) AS high_count,
    max(if(final_risk_level = 'medium', patient_count, 0)) AS medium_count,
    max(if(final_risk_level = 'low', patient_count, 0)) AS low_count
FROM risk_by_condition
GROUP BY ALL
