-- uses: current_scores, town_residents
SELECT (row_number() OVER (ORDER BY city))::INT AS list_rank, city
FROM (
    SELECT city
    FROM current_scores JOIN town_residents USING (patient_id)
    WHERE final_risk_level IN ('high', 'medium', 'low')
    ORDER BY final_risk_score DESC, patient_id
    LIMIT 1000
)
GROUP BY city
