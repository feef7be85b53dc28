-- uses: last_run_alerts
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, location_id))::INT AS list_rank,
    location_id,
    count(*) AS patients,
    round(sum(final_risk_score::DECIMAL(24, 8)) * 10 / count(*)) / 10 AS avg_score,
    round(sum(aqi) / count(aqi))::INT AS avg_aqi
FROM last_run_alerts
GROUP BY location_id
QUALIFY list_rank <= 5
