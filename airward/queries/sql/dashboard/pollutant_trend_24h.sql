-- uses: last_day_scores
SELECT
    hour_start,
    round(sum(pm25) * 100 / count(pm25)) / 100 AS avg_pm25,
    round(sum(ozone) * 100 / count(ozone)) / 100 AS avg_ozone,
    round(sum(aqi) * 10 / count(aqi)) / 10 AS avg_aqi
FROM last_day_scores
GROUP BY ALL
