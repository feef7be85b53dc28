-- uses: build_patient_features, respiratory_cohort
SELECT
    name AS ehr_risk_level,
    patient_count,
    100 * patient_count / nullif((SELECT count(*) FROM build_patient_features), 0) AS percent_of_all,
    cohort_count,
    100 * cohort_count / nullif(patient_count, 0) AS cohort_percent
FROM (
    SELECT
        name,
        (SELECT count(*) FROM build_patient_features WHERE name IN (ehr_risk_level, 'all')) AS patient_count,
        (SELECT count(*) FROM respiratory_cohort WHERE name IN (ehr_risk_level, 'all')) AS cohort_count
    FROM (VALUES ('high'), ('medium'), ('low'), ('all')) AS levels(name)
)
