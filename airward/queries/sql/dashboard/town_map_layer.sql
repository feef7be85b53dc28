-- uses: risk_map
SELECT
    town,
    coalesce(upper(dominant_risk[1]) || dominant_risk[2:], 'No data') AS risk_label,
    avg_risk_score, patient_count, high_count, medium_count, low_count
FROM towns LEFT JOIN risk_map ON town = city
