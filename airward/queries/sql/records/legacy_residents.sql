-- uses: judged_lines
SELECT DISTINCT ON (line_text)
    nullif(fields[1], '') AS patient_id,
    CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') THEN TRY_CAST(fields[2] AS DATE) END AS birthdate,
    nullif(fields[15], '') AS gender, nullif(fields[13], '') AS race, nullif(fields[14], '') AS ethnicity,
    tight.city, 'MA' AS state, tight.zip, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
    replace(lower(tight.city), ' ', '_') || '_ma' AS location_id
FROM judged_lines
WHERE tight.city IN (SELECT town FROM towns)
