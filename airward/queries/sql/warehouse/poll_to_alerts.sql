-- uses: provider_readings, respiratory_cohort, build_patient_features
WITH turns AS (
    SELECT round_number, (SELECT max(polled_at) FROM provider_payloads) - to_hours(back) AS alert_time
    FROM (VALUES (1, 6), (2, 0)) AS numbers(round_number, back)
),
scored AS (
    SELECT
        event_id, event_time, polled_at AS kafka_timestamp, location_id, aqi, pm25, ozone, patient_id, polled_at,
        greatest(
            len([x FOR x IN [50, 75, 100, 150, 200, 300] IF aqi > x]),
            len([x FOR x IN [15, 25, 35, 55, 150, 250] IF pm25 > x])
        ) AS dust,
        len([x FOR x IN [70, 85, 105, 125, 200] IF ozone > x]) AS smog,
        (dust + smog + CASE WHEN humidity > 85 THEN 2 WHEN humidity NOT BETWEEN 25 AND 70 THEN 1 ELSE 0 END + CASE
            WHEN temperature_c NOT BETWEEN -10 AND 38 THEN 2 WHEN temperature_c NOT BETWEEN 0 AND 32 THEN 1 ELSE 0
        END)::INT AS weather_risk_score,
        ehr_risk_score + weather_risk_score + least(ehr_risk_score * weather_risk_score / 20, 12) + (
            has_asthma * smog + greatest(has_copd, has_emphysema, has_chronic_bronchitis) * dust
        ) AS final_risk_score,
        if(final_risk_score >= 18, 'high', 'lower') AS final_risk_level
    FROM provider_readings
    JOIN (FROM build_patient_features SEMI JOIN respiratory_cohort USING (patient_id)) USING (location_id)
),
latest AS (
    FROM turns JOIN (FROM score_history UNION ALL BY NAME FROM scored) ON coalesce(polled_at, alert_time) <= alert_time
    QUALIFY row_number() OVER (
        PARTITION BY round_number, patient_id
        ORDER BY event_time DESC NULLS LAST, event_id DESC, kafka_timestamp DESC, final_risk_score DESC
    ) = 1
)
SELECT
    round_number, patient_id, alert_time, event_time, latest.location_id, final_risk_score, ehr_risk_score,
    weather_risk_score, aqi, pm25, ozone, age, has_asthma, has_copd, uses_oxygen
FROM latest JOIN build_patient_features USING (patient_id)
WHERE final_risk_level = 'high' AND NOT EXISTS (
    FROM alert_log AS logged
    WHERE logged.patient_id = latest.patient_id AND logged.alert_time >= latest.alert_time - INTERVAL 24 HOURS
)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY round_number) = 1
