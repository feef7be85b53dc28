-- uses: ranked_scores, last_arrival
-- Measures become decimals, so that their sums are exact.
SELECT
    * REPLACE (
        pm25::DECIMAL(24, 8) AS pm25, ozone::DECIMAL(24, 8) AS ozone,
        temperature_c::DECIMAL(24, 8) AS temperature_c, humidity::DECIMAL(24, 8) AS humidity
    ),
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start
FROM ranked_scores
WHERE event_time >= (FROM last_arrival) - INTERVAL 24 HOURS
