-- uses: last_day_scores
SELECT
    location_id, hour_start,
    round(sum(pm25) * 100 / count(pm25)) / 100 AS avg_pm25,
    round(sum(ozone) * 100 / count(ozone)) / 100 AS avg_ozone,
    round(sum(aqi) * 10 / count(aqi)) / 10 AS avg_aqi,
    greatest(max(avg_pm25) OVER chart, 43.75) AS pm25_ceiling,
    greatest(max(avg_ozone) OVER chart, 87.5) AS ozone_ceiling,
    greatest(max(avg_aqi) OVER chart, 125) AS aqi_ceiling
FROM last_day_scores
GROUP BY location_id, hour_start
WINDOW chart AS (PARTITION BY location_id)
