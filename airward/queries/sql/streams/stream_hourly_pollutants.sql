-- uses: weather_events_decoded
SELECT
    location_id,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    count(*) AS events, avg(pm25) AS avg_pm25, avg(ozone) AS avg_ozone, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM weather_events_decoded
WHERE event_time IS NOT NULL
GROUP BY ALL
