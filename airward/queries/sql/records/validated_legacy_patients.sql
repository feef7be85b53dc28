-- uses: legacy_residents, latest_encounter
SELECT
    patient_id,
    (year(day) - year(birthdate) - (strftime(day, '%m%d') < strftime(birthdate, '%m%d'))::INT)::INT AS age,
    gender, race, ethnicity, city, state, zip, lat, lon, location_id
FROM (SELECT *, (FROM latest_encounter) AS day FROM legacy_residents)
