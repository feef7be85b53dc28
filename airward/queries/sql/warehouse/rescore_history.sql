-- uses: respiratory_cohort
WITH rescored AS (
    SELECT
        patient_id, final_risk_level AS old_level, final_risk_score AS old_score,
        greatest(
            len([x FOR x IN [50, 75, 100, 150, 200, 300] IF aqi > x]),
            len([x FOR x IN [15, 25, 35, 55, 150, 250] IF pm25 > x])
        ) AS particles,
        len([x FOR x IN [70, 85, 105, 125, 200] IF ozone > x]) AS smog,
        particles + smog
            + CASE WHEN humidity > 85 THEN 2 WHEN humidity NOT BETWEEN 25 AND 70 THEN 1 ELSE 0 END
            + CASE WHEN temperature_c NOT BETWEEN -10 AND 38 THEN 2
                WHEN temperature_c NOT BETWEEN 0 AND 32 THEN 1 ELSE 0 END
            AS weather,
        ehr_risk_score + weather + least(ehr_risk_score * weather / 20, 12)
            + has_asthma * smog + greatest(has_copd, has_emphysema, has_chronic_bronchitis) * particles AS new_score
    FROM score_history LEFT JOIN respiratory_cohort USING (patient_id)
)
SELECT
    old_level,
    CASE WHEN new_score IS NULL THEN 'dropped' WHEN new_score >= 18 THEN 'high'
        WHEN new_score >= 8 THEN 'medium' ELSE 'low' END AS new_level,
    count(*) AS scored_rows,
    count(DISTINCT patient_id) AS patients,
    avg(old_score) AS avg_old_score,
    avg(new_score) AS avg_new_score
FROM rescored
GROUP BY ALL
