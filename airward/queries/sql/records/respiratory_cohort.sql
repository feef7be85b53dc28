-- uses: features_by_build
SELECT patient_id, location_id, COLUMNS('^has_|^recent_|^uses_'), ehr_risk_score, ehr_risk_level
FROM features_by_build
WHERE layout = 'modern' AND build = 'present' AND in_cohort
