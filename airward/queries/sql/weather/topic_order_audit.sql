-- uses: weather_events_decoded
SELECT
    location_id,
    count(*) AS message_count,
    count(DISTINCT kafka_partition) AS partition_count,
    count(event_id) - count(DISTINCT event_id) AS resent_count,
    count(*) FILTER (event_time < newest_so_far) AS out_of_order,
    floor(max(epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1000000)::BIGINT AS max_delay_seconds
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY location_id, kafka_partition ORDER BY kafka_offset) AS newest_so_far
    FROM weather_events_decoded
)
GROUP BY ALL
