-- uses: weather_events_decoded
SELECT
    kafka_partition, kafka_offset, event_id, location_id,
    len([x FOR x IN [50, 75, 100, 150, 200, 300] IF aqi > x])::INT AS aqi_score,
    len([x FOR x IN [15, 25, 35, 55, 150, 250] IF pm25 > x])::INT AS pm25_score,
    greatest(aqi_score, pm25_score) AS particulate_score,
    len([x FOR x IN [70, 85, 105, 125, 200] IF ozone > x])::INT AS ozone_score,
    CASE WHEN humidity > 85 THEN 2 WHEN humidity NOT BETWEEN 25 AND 70 THEN 1 ELSE 0 END AS humidity_score,
    CASE WHEN temperature_c NOT BETWEEN -10 AND 38 THEN 2
        WHEN temperature_c NOT BETWEEN 0 AND 32 THEN 1 ELSE 0 END AS temp_score,
    particulate_score + ozone_score + humidity_score + temp_score AS weather_risk_score
FROM weather_events_decoded
