-- uses: patient_listing
SELECT (row_number() OVER (PARTITION BY city ORDER BY final_risk_score DESC, patient_id))::INT AS list_rank, *
FROM patient_listing
WHERE final_risk_level IN ('high', 'medium')
QUALIFY list_rank <= 1000
