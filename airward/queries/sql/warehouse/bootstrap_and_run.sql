-- uses: town_residents, respiratory_cohort, build_location_manifest
-- uses: stream_risk_scores, refresh_dim_location, merge_current_scores
WITH facts AS (FROM score_history UNION ALL FROM stream_risk_scores),
quiet AS (FROM alert_log WHERE alert_time >= (SELECT max(kafka_timestamp) FROM facts) - INTERVAL 24 HOURS)
SELECT 'features' AS artifact, count(*) AS total_rows FROM town_residents
UNION ALL SELECT 'cohort', count(*) FROM respiratory_cohort
UNION ALL SELECT 'manifest', count(*) FROM build_location_manifest
UNION ALL SELECT 'scored', count(*) FROM stream_risk_scores
UNION ALL SELECT 'facts', count(*) FROM facts
UNION ALL SELECT 'locations', count(*) FROM refresh_dim_location
UNION ALL SELECT 'alerts', count(*) + (SELECT count(*) FROM alert_log)
FROM merge_current_scores SEMI JOIN town_residents USING (patient_id) ANTI JOIN quiet USING (patient_id)
WHERE final_risk_level = 'high'
