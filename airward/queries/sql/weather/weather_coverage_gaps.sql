-- uses: weather_events_decoded, respiratory_cohort
WITH gaps AS (
    SELECT
        *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY location_id ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT location_id, event_time FROM weather_events_decoded WHERE event_time IS NOT NULL)
)
SELECT
    location_id, cohort_patients,
    count(event_time) AS observations,
    max(event_time) AS last_observed,
    max(gap) // 60000000 AS longest_gap_minutes,
    CASE
        WHEN last_observed IS NULL THEN 'never'
        WHEN last_observed > (SELECT max(kafka_timestamp) FROM weather_messages) - INTERVAL 60 MINUTES THEN 'fresh'
        ELSE 'stale'
    END AS coverage
FROM (SELECT location_id, count(*) AS cohort_patients FROM respiratory_cohort GROUP BY ALL)
LEFT JOIN gaps USING (location_id)
GROUP BY location_id, cohort_patients
