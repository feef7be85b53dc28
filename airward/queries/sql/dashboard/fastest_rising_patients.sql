-- uses: current_scores, ranked_scores, last_arrival
SELECT (row_number() OVER (ORDER BY delta_score DESC, patient_id))::INT AS list_rank, *
FROM (
    SELECT
        patient_id, location_id, final_risk_level AS now_level,
        round(final_risk_score::DECIMAL(24, 8), 2)::DOUBLE AS now_score,
        round(earlier, 2)::DOUBLE AS prev_score,
        round(final_risk_score::DECIMAL(24, 8) - earlier, 2)::DOUBLE AS delta_score
    FROM current_scores
    JOIN (
        SELECT patient_id, arg_min(final_risk_score, list_rank)::DECIMAL(24, 8) AS earlier
        FROM ranked_scores
        WHERE event_time < (FROM last_arrival) - INTERVAL 6 HOURS
        GROUP BY patient_id
    ) USING (patient_id)
)
QUALIFY list_rank <= 15
