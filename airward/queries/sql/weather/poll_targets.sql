-- uses: build_location_manifest
SELECT
    location_id, city, patient_count,
    coalesce(nullif(trim(zip, ' '), ''), trim(city, ' ') || ', ' || state) AS search_text,
    patient_count >= 1000 AS polled_continuously
FROM build_location_manifest
