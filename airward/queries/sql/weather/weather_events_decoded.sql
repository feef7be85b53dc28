SELECT
    kafka_partition, kafka_offset, kafka_timestamp,
    event ->> 'event_id' AS event_id,
    TRY_CAST(
        iso.minutes || coalesce(nullif(iso.seconds, ''), ':00') || coalesce(nullif(iso.zone, ''), 'Z') AS TIMESTAMPTZ
    ) AS event_time,
    event ->> 'location_id' AS location_id,
    event ->> 'city' AS city,
    event ->> 'state' AS state,
    event ->> 'zip' AS zip,
    TRY_CAST((event -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST((event -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    TRY_CAST((event -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
    TRY_CAST((event -> 'pm25')::VARCHAR AS DOUBLE) AS pm25,
    TRY_CAST((event -> 'pm10')::VARCHAR AS DOUBLE) AS pm10,
    TRY_CAST((event -> 'ozone')::VARCHAR AS DOUBLE) AS ozone,
    TRY_CAST((event -> 'nitrogen_dioxide')::VARCHAR AS DOUBLE) AS nitrogen_dioxide,
    CASE WHEN json_type(event -> 'aqi') LIKE '%BIGINT' THEN TRY_CAST(event ->> 'aqi' AS INT) END AS aqi,
    TRY_CAST((event -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
    TRY_CAST((event -> 'wind_speed')::VARCHAR AS DOUBLE) AS wind_speed,
    event ->> 'source' AS source
FROM (
    SELECT
        *,
        TRY_CAST(message_value AS JSON) AS event,
        regexp_extract(
            event ->> 'event_time',
            '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
            ['minutes', 'seconds', 'zone']
        ) AS iso
    FROM weather_messages
)
WHERE location_id IS NOT NULL
