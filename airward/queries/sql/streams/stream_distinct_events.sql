-- uses: weather_events_decoded
SELECT * EXCLUDE (city, state, zip, lat, lon, source)
FROM weather_events_decoded
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
