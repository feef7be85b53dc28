-- uses: scored_pairs_by_build
SELECT
    patient_id,
    timezone('UTC', event_time)::DATE AS event_date,
    count(*) AS scored_rows,
    count(*) FILTER (final_risk_level = 'high') AS high_rows,
    max(final_risk_score) AS peak_score,
    avg(final_risk_score) AS avg_score,
    ehr_risk_score,
    avg(weather_risk_score) AS avg_weather,
    avg(interaction) AS avg_interaction,
    avg(bonus) AS avg_bonus
FROM scored_pairs_by_build
WHERE build = 'present' AND event_time IS NOT NULL
GROUP BY ALL
