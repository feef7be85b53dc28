-- uses: paired_answers, refresh_geocode_cache, provider_readings
SELECT
    location_id,
    CASE
        WHEN paired.polled_at IS NULL THEN 'missing_feed'
        WHEN geocode.lat IS NULL THEN 'no_coordinates'
        ELSE 'bad_time'
    END AS reason,
    count(*) AS polls,
    max(polled_at) AS last_failed
FROM (SELECT location_id, polled_at FROM provider_payloads EXCEPT SELECT location_id, polled_at FROM provider_readings)
LEFT JOIN paired_answers AS paired USING (location_id, polled_at)
LEFT JOIN refresh_geocode_cache AS geocode USING (location_id)
GROUP BY ALL
