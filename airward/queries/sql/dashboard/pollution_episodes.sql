WITH measured AS (FROM score_history WHERE event_time IS NOT NULL AND pm25 IS NOT NULL),
observed AS (
    SELECT
        location_id, event_time,
        max(pm25) AS reading,
        sum((reading <= 35)::INT) OVER (PARTITION BY location_id ORDER BY event_time) AS clean_so_far
    FROM measured
    GROUP BY location_id, event_time
)
SELECT
    location_id,
    min(event_time) AS started,
    max(event_time) AS ended,
    count(DISTINCT event_time) AS observations,
    max(reading) AS peak_pm25,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (final_risk_level = 'high') AS high_patients
FROM observed JOIN measured USING (location_id, event_time)
WHERE reading > 35
GROUP BY location_id, clean_so_far
