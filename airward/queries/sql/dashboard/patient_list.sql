-- uses: patient_listing
SELECT
    (row_number() OVER (ORDER BY final_risk_score DESC, patient_id))::INT AS list_rank,
    *,
    concat_ws(' | ', patient_id, city, final_risk_level) AS label_text
FROM patient_listing
WHERE final_risk_level = 'high'
QUALIFY list_rank <= 1000
