-- uses: levels_a_day_ago
SELECT from_level, final_risk_level AS to_level, count(*) AS patient_count FROM levels_a_day_ago GROUP BY ALL
