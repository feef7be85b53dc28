-- uses: town_residents
SELECT DISTINCT
    id AS patient_id, city, state,
    CASE WHEN state IS DISTINCT FROM 'MA' THEN 'state' WHEN city IS NULL THEN 'no_city'
        ELSE 'unknown_city' END AS reason,
    (SELECT min(town) FROM towns WHERE lower(trim(town, ' ')) = lower(trim(city, ' '))) AS near_town
FROM patients
WHERE id NOT IN (SELECT patient_id FROM town_residents)
