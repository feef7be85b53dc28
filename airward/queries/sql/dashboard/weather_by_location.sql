-- uses: last_day_scores
SELECT
    location_id,
    round(sum(aqi) * 10 / count(aqi)) / 10 AS avg_aqi,
    max(aqi) AS max_aqi,
    round(sum(pm25) * 10 / count(pm25)) / 10 AS avg_pm25,
    round(sum(ozone) * 10 / count(ozone)) / 10 AS avg_ozone,
    round(sum(temperature_c) * 10 / count(temperature_c)) / 10 AS avg_temp_c,
    round(sum(humidity) * 10 / count(humidity)) / 10 AS avg_humidity,
    count(*) AS events
FROM last_day_scores
GROUP BY ALL
