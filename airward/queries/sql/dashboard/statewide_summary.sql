-- uses: risk_map
SELECT
    count(*) AS location_count,
    coalesce(sum(patient_count), 0)::BIGINT AS patient_count,
    round(sum(avg_risk_score::DECIMAL(24, 8)) * 100 / count(*)) / 100 AS avg_risk_score
FROM risk_map
