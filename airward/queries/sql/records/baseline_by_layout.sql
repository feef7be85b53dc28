-- uses: judged_lines
WITH people AS (
    SELECT DISTINCT 'modern' AS layout, * RENAME (id AS patient_id, birthdate AS birth_date) FROM patients
    UNION ALL
    SELECT DISTINCT ON (line_text)
        'legacy', fields[1],
        CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') THEN TRY_CAST(fields[2] AS DATE) END,
        fields[15], fields[13], fields[14], loose.city, loose.state, NULL, loose.zip, NULL, NULL
    FROM judged_lines
    WHERE verdict = 'accepted'
),
diagnoses AS (SELECT patient AS patient_id, string_agg(upper(description), '|') AS text FROM conditions GROUP BY ALL)
SELECT
    people.*,
    (2025 - year(birth_date) - ('1101' < strftime(birth_date, '%m%d'))::INT)::INT AS age,
    regexp_replace(lower(coalesce(city, 'unknown')), '[^a-z0-9]+', '_', 'g') || '_'
        || regexp_replace(lower(coalesce(state, 'unknown')), '[^a-z0-9]+', '_', 'g') AS location_id,
    coalesce(text LIKE '%ASTHMA%', false)::INT AS has_asthma,
    coalesce(regexp_matches(text, 'CHRONIC OBSTRUCTIVE|COPD|EMPHYSEMA'), false)::INT AS has_copd,
    coalesce(text LIKE '%HEART FAILURE%', false)::INT AS has_heart_failure,
    coalesce(text LIKE '%HYPERTENSION%', false)::INT AS has_hypertension,
    (0.05 + 0.12 * coalesce(age >= 65, false)::INT + 0.18 * has_asthma + 0.25 * has_copd
        + 0.22 * has_heart_failure + 0.10 * has_hypertension)::DOUBLE AS baseline_risk
FROM people LEFT JOIN diagnoses USING (patient_id)
