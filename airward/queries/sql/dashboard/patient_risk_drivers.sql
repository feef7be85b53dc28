-- uses: current_scores
SELECT
    patient_id,
    (row_number() OVER (PARTITION BY patient_id ORDER BY (reading - ok) / (bad - ok) DESC, place))::INT AS driver_rank,
    driver, reading,
    (reading - ok) / (bad - ok) AS excess,
    CASE WHEN reading >= bad THEN 'high' WHEN reading >= ok THEN 'medium' ELSE 'low' END AS severity
FROM (
    SELECT patient_id, 1 AS place, 'PM2.5' AS driver, pm25 AS reading, 15 AS ok, 35 AS bad FROM current_scores
    UNION ALL SELECT patient_id, 2, 'Ozone', ozone, 50, 70 FROM current_scores
    UNION ALL SELECT patient_id, 3, 'AQI', aqi, 50, 100 FROM current_scores
)
WHERE reading IS NOT NULL
QUALIFY driver_rank <= 2
