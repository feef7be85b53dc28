-- uses: town_residents, legacy_residents, builds
-- uses: condition_flags_by_build, encounter_counts_by_build, medication_flags_by_build
WITH people AS (
    SELECT *, unnest((SELECT list(build) FROM builds)) AS build
    FROM (SELECT 'modern' AS layout, * FROM town_residents UNION ALL SELECT 'legacy', * FROM legacy_residents)
),
joined AS (
    SELECT
        layout, build, day, patient_id,
        (year(day) - year(birthdate) - (strftime(day, '%m%d') < strftime(birthdate, '%m%d'))::INT)::INT AS age,
        gender, race, ethnicity, city, state, zip, lat, lon, location_id,
        coalesce(COLUMNS('^has_|^recent_|_count$|^uses_'), 0)
    FROM people
    JOIN builds USING (build)
    LEFT JOIN condition_flags_by_build USING (build, patient_id)
    LEFT JOIN encounter_counts_by_build USING (build, patient_id)
    LEFT JOIN medication_flags_by_build USING (build, patient_id)
)
SELECT
    * EXCLUDE (day),
    CASE WHEN age >= 75 THEN 3 WHEN age >= 65 THEN 2 WHEN age >= 50 THEN 1 ELSE 0 END AS age_score,
    4 * greatest(has_copd, has_emphysema, has_chronic_bronchitis) + 3 * has_asthma
        + least(3 * recent_pneumonia + recent_respiratory_infection, 3) AS condition_score,
    (least(5 * asthma_emergency_admission_count, 8) + least(2 * emergency_encounter_count, 4)
        + least(2 * hospital_admission_count, 4) + least(asthma_followup_count, 2))::INT AS encounter_score,
    4 * uses_oxygen + 2 * uses_steroid + uses_inhaler AS medication_score,
    least(age_score + condition_score + encounter_score + medication_score, 25) AS ehr_risk_score,
    CASE WHEN ehr_risk_score >= 12 THEN 'high' WHEN ehr_risk_score >= 6 THEN 'medium' ELSE 'low' END AS ehr_risk_level,
    day AS last_updated,
    1 IN (*COLUMNS('^has_|^recent_|^uses_')) AS in_cohort
FROM joined
