-- uses: current_scores, refresh_dim_location
SELECT
    location_id, city, state,
    round(sum(score) * 100 / count(*)) / 100 AS avg_risk_score,
    CASE WHEN sum(score) >= 18 * count(*) THEN 'high' WHEN sum(score) >= 8 * count(*) THEN 'medium'
        ELSE 'low' END AS dominant_risk,
    count(*) AS patient_count,
    count(*) FILTER (final_risk_level = 'high') AS high_count,
    count(*) FILTER (final_risk_level = 'medium') AS medium_count,
    count(*) FILTER (final_risk_level = 'low') AS low_count
FROM (SELECT *, final_risk_score::DECIMAL(24, 8) AS score FROM current_scores)
JOIN refresh_dim_location USING (location_id)
GROUP BY ALL
