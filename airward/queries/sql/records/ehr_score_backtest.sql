-- uses: features_by_build
SELECT
    ehr_risk_score, ehr_risk_level,
    count(*) AS patient_count,
    count(*) FILTER (had_emergency) AS emergency_patients,
    emergency_patients / patient_count AS emergency_rate,
    sum(emergency_patients) OVER (ORDER BY ehr_risk_score DESC)
        / nullif(sum(emergency_patients) OVER (), 0) AS caught_share
FROM (
    SELECT *, EXISTS (
        FROM encounters
        WHERE patient = patient_id AND encounter_date > last_updated AND upper(description) LIKE '%EMERGENCY%'
    ) AS had_emergency
    FROM features_by_build
    WHERE layout = 'modern' AND build = 'back_90'
)
GROUP BY ehr_risk_score, ehr_risk_level
