SELECT *, regexp_replace(lower(city), '[^a-z0-9]+', '_', 'g') || '_ma' AS location_id
FROM (
    SELECT DISTINCT
        id AS patient_id, birthdate, gender, race, ethnicity,
        array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(city), ' ')], ' ') AS city,
        state, zip, lat, lon
    FROM patients
)
WHERE state = 'MA' AND city IN (SELECT town FROM towns)
