-- uses: town_residents
SELECT
    location_id, location_known,
    count(*) AS total_rows,
    count(*) FILTER (unknown_patient) AS unknown_patient_rows,
    count(DISTINCT patient_id) FILTER (unknown_patient) AS unknown_patients
FROM (
    SELECT
        *,
        location_id IN (SELECT location_id FROM town_residents) AS location_known,
        patient_id NOT IN (SELECT patient_id FROM town_residents) AS unknown_patient
    FROM score_history
)
GROUP BY ALL
HAVING NOT location_known OR unknown_patients > 0
