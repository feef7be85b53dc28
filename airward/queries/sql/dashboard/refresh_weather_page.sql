-- uses: last_day_scores
WITH places AS (
    SELECT
        sum(pm25) > 15 * count(pm25) AS pm25,
        sum(ozone) > 70 * count(ozone) AS ozone,
        sum(aqi) > 100 * count(aqi) AS aqi
    FROM last_day_scores
    GROUP BY location_id
)
SELECT
    *,
    locations_over / nullif(total_locations, 0) AS share_over,
    CASE WHEN share_over >= 0.5 THEN 'high' WHEN share_over >= 0.2 THEN 'medium'
        WHEN share_over >= 0 THEN 'low' ELSE 'info' END AS severity
FROM (
    SELECT 'pm25' AS pollutant, 15 AS threshold, count(*) AS total_locations, count(*) FILTER (pm25) AS locations_over
    FROM places
    UNION ALL SELECT 'ozone', 70, count(*), count(*) FILTER (ozone) FROM places
    UNION ALL SELECT 'aqi', 100, count(*), count(*) FILTER (aqi) FROM places
)
