-- uses: current_scores, stream_risk_scores
SELECT
    patient_id, event_id, event_time, kafka_timestamp, location_id, final_risk_score, final_risk_level,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY patient_id) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM (SELECT *, true AS is_stored FROM current_scores UNION ALL SELECT *, false FROM stream_risk_scores)
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST, kafka_timestamp DESC, final_risk_score DESC,
        is_stored DESC
) = 1
