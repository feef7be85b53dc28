-- uses: patient_listing
SELECT (row_number() OVER (ORDER BY final_risk_score DESC, patient_id))::INT AS list_rank, *
FROM patient_listing
WHERE patient_id ILIKE '%a7%'
QUALIFY list_rank <= 50
