-- uses: weather_events_decoded, weather_risk_bands, respiratory_cohort, build_patient_features, refresh_geocode_cache
WITH fresh AS (
    SELECT event.*, weather_risk_score, ozone_score, particulate_score
    FROM weather_events_decoded AS event JOIN weather_risk_bands USING (kafka_partition, kafka_offset, location_id)
    WHERE event_time > (SELECT max(kafka_timestamp) FROM weather_messages) - INTERVAL 60 MINUTES
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY event_time DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
),
placed AS (FROM refresh_geocode_cache WHERE abs(lat) <= 90 AND abs(lon) <= 180),
pairs AS (
    SELECT
        here.location_id, there.location_id AS donor_location_id,
        round(2 * 6371000 * asin(sqrt(least(1, sin(radians(there.lat - here.lat) / 2) ** 2
            + cos(radians(here.lat)) * cos(radians(there.lat)) * sin(radians(there.lon - here.lon) / 2) ** 2
        ))))::BIGINT AS distance_m
    FROM placed AS here, (FROM placed SEMI JOIN fresh USING (location_id)) AS there
    QUALIFY row_number() OVER (PARTITION BY here.location_id ORDER BY distance_m, donor_location_id) = 1
)
SELECT
    patient_id, patient.location_id, donor_location_id, distance_m, event_id, event_time, weather_risk_score,
    ehr_risk_score + weather_risk_score + least(ehr_risk_score * weather_risk_score / 20, 12) + (
        has_asthma * ozone_score + greatest(has_copd, has_emphysema, has_chronic_bronchitis) * particulate_score
    ) AS final_risk_score,
    CASE WHEN final_risk_score >= 18 THEN 'high' WHEN final_risk_score >= 8 THEN 'medium'
        WHEN final_risk_score >= 0 THEN 'low' END AS final_risk_level
FROM (
    FROM build_patient_features SEMI JOIN respiratory_cohort USING (patient_id) ANTI JOIN fresh USING (location_id)
) AS patient
LEFT JOIN pairs USING (location_id)
LEFT JOIN fresh ON fresh.location_id = donor_location_id
