-- uses: latest_encounter
SELECT DISTINCT
    id AS patient_id,
    (year(day) - year(birthdate) - (strftime(day, '%m%d') < strftime(birthdate, '%m%d'))::INT)::INT AS age,
    gender, race, ethnicity, town AS city, state, zip, lat, lon,
    regexp_replace(lower(town), '[^a-z0-9]+', '_', 'g') || '_ma' AS location_id
FROM (
    SELECT
        *,
        (FROM latest_encounter) AS day,
        (SELECT min(town) FROM towns WHERE lower(trim(town, ' ')) = lower(trim(city, ' '))) AS town
    FROM patients
)
WHERE state = 'MA' AND town IS NOT NULL
