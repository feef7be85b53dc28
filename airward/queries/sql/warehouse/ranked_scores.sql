SELECT *, row_number() OVER (
    PARTITION BY patient_id
    ORDER BY event_time DESC NULLS LAST, event_id DESC, kafka_timestamp DESC, final_risk_score DESC
)::INT AS list_rank
FROM score_history
