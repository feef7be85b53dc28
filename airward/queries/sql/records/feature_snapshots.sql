-- uses: features_by_build
SELECT patient_id, last_updated AS snapshot_date, age, ehr_risk_score, ehr_risk_level, in_cohort
FROM features_by_build
WHERE layout = 'modern' AND build <> 'present'
