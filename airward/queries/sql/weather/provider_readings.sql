-- uses: paired_answers, refresh_geocode_cache
WITH located AS (
    SELECT
        *,
        (SELECT name FROM pg_timezone_names() WHERE name = timezone) AS zone,
        CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN TRY_CAST(local_time AS TIMESTAMP) END AS clock
    FROM paired_answers JOIN refresh_geocode_cache USING (location_id)
),
-- A repeated local time is read with the offset of the day before, if that shows the same clock time.
timed AS (SELECT *, timezone(zone, clock - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS by_old_offset FROM located)
SELECT
    location_id, polled_at,
    location_id || '-' || epoch_us(polled_at) // 1000 AS event_id,
    CASE
        WHEN local_time IS NULL THEN polled_at
        WHEN timezone(zone, by_old_offset) = clock THEN by_old_offset
        ELSE timezone(zone, clock)
    END AS event_time,
    lat, lon,
    TRY_CAST((weather -> 'temperature_2m')::VARCHAR AS DOUBLE) AS temperature_c,
    TRY_CAST((air -> 'pm2_5')::VARCHAR AS DOUBLE) AS pm25,
    TRY_CAST((air -> 'pm10')::VARCHAR AS DOUBLE) AS pm10,
    TRY_CAST((air -> 'ozone')::VARCHAR AS DOUBLE) AS ozone,
    TRY_CAST((air -> 'nitrogen_dioxide')::VARCHAR AS DOUBLE) AS nitrogen_dioxide,
    CASE WHEN json_type(air -> 'us_aqi') LIKE '%BIGINT' THEN TRY_CAST(air ->> 'us_aqi' AS INT) END AS aqi,
    TRY_CAST((weather -> 'relative_humidity_2m')::VARCHAR AS DOUBLE) AS humidity,
    TRY_CAST((weather -> 'wind_speed_10m')::VARCHAR AS DOUBLE) AS wind_speed
FROM timed
WHERE event_time IS NOT NULL
