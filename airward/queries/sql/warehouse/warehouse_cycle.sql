-- uses: build_patient_features, generate_alerts
SELECT 'scores' AS table_name, count(*) AS rows_added, count(*) AS total_rows FROM score_history
UNION ALL
SELECT 'features', count(*), count(*) FROM build_patient_features
UNION ALL
SELECT 'alerts', count(*), count(*) + (SELECT count(*) FROM alert_log) FROM generate_alerts
