-- uses: builds
SELECT
    build,
    patient AS patient_id,
    count(*) FILTER (upper(description) LIKE '%EMERGENCY HOSPITAL ADMISSION FOR ASTHMA%')
        AS asthma_emergency_admission_count,
    count(*) FILTER (upper(description) LIKE '%EMERGENCY%') AS emergency_encounter_count,
    count(*) FILTER (regexp_matches(upper(description), 'INPATIENT|HOSPITAL ADMISSION')) AS hospital_admission_count,
    count(*) FILTER (upper(description) LIKE '%ASTHMA FOLLOW%') AS asthma_followup_count,
    count(*) FILTER (
        regexp_matches(upper(reasondescription), 'ASTHMA|SINUSITIS|BRONCHITIS|PNEUMONIA|RESPIRATORY')
    ) AS respiratory_reason_count
FROM encounters JOIN builds ON encounter_date BETWEEN day - 90 AND known_until
WHERE patient IS NOT NULL
GROUP BY ALL
