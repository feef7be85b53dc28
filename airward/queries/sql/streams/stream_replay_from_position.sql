-- uses: weather_events_decoded, scored_pairs_by_build
WITH starts AS (
    SELECT kafka_partition, min(kafka_offset) FILTER (
        kafka_timestamp >= (SELECT max(kafka_timestamp) FROM weather_messages) - INTERVAL 24 HOURS
    ) AS start_offset
    FROM weather_messages
    GROUP BY kafka_partition
),
items AS (
    SELECT kafka_partition, kafka_offset, 'message' AS kind FROM weather_messages
    UNION ALL
    SELECT kafka_partition, kafka_offset, 'event' FROM weather_events_decoded
    UNION ALL
    SELECT kafka_partition, kafka_offset, final_risk_level FROM scored_pairs_by_build WHERE build = 'present'
)
SELECT
    starts.*,
    count(*) FILTER (kind = 'message') AS messages_read,
    count(*) FILTER (kind = 'event') AS events_decoded,
    count(*) FILTER (kind IN ('high', 'medium', 'low')) AS scored_rows,
    count(*) FILTER (kind = 'high') AS high_rows
FROM starts LEFT JOIN items ON items.kafka_partition = starts.kafka_partition AND kafka_offset >= start_offset
GROUP BY ALL
