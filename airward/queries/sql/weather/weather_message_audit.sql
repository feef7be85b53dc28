-- uses: weather_events_decoded
SELECT
    kafka_partition,
    CASE
        WHEN coalesce(message_value, '') = '' THEN 'empty'
        WHEN json_type(TRY_CAST(message_value AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN location_id IS NULL THEN 'no_location'
        WHEN event_time IS NULL THEN 'no_time'
        ELSE 'ok'
    END AS verdict,
    count(*) AS message_count,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset
FROM weather_messages LEFT JOIN weather_events_decoded USING (kafka_partition, kafka_offset)
GROUP BY ALL
