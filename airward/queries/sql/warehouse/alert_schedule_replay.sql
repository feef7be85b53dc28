-- uses: ranked_scores
-- Runs are numbered in tens of minutes since the epoch, and every run of every patient is listed.
WITH RECURSIVE arrivals AS (
    SELECT patient_id, (epoch_us(kafka_timestamp) + 599999999) // 600000000 AS run, min(list_rank) AS best
    FROM ranked_scores
    GROUP BY ALL
),
runs AS (
    SELECT patient_id, unnest(generate_series(min(run), (SELECT max(run) FROM arrivals))) AS run
    FROM arrivals
    GROUP BY patient_id
),
high_runs AS (
    SELECT *
    FROM (
        SELECT patient_id, run, min(best) OVER (PARTITION BY patient_id ORDER BY run) AS list_rank
        FROM runs LEFT JOIN arrivals USING (patient_id, run)
    )
    JOIN ranked_scores USING (patient_id, list_rank)
    WHERE final_risk_level = 'high'
),
raised AS (
    SELECT patient_id, min(run) AS run FROM high_runs GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(high_runs.run)
    FROM raised JOIN high_runs USING (patient_id)
    WHERE high_runs.run > raised.run + 144
    GROUP BY patient_id
)
SELECT patient_id, to_timestamp(run * 600) AS alert_time, event_id, event_time, location_id, final_risk_score
FROM high_runs SEMI JOIN raised USING (patient_id, run)
