-- uses: judged_lines
WITH accepted AS (SELECT DISTINCT line_text, loose, tight FROM judged_lines WHERE verdict = 'accepted'),
cities AS (
    SELECT 'loose' AS rule_name, count(*) AS lines FROM accepted WHERE loose.state = 'MA' GROUP BY loose.city
    UNION ALL
    SELECT 'strict', count(*) FROM accepted WHERE tight.city <> '' GROUP BY tight.city
    UNION ALL
    SELECT 'validated', count(*) FROM accepted WHERE tight.city IN (SELECT town FROM towns) GROUP BY tight.city
)
SELECT
    rule_name,
    coalesce(sum(lines), 0)::BIGINT AS line_count,
    count(lines) AS city_count,
    count(*) FILTER (lines = 1) AS single_line_cities
FROM (VALUES ('loose'), ('strict'), ('validated')) AS rules(rule_name)
LEFT JOIN cities USING (rule_name)
GROUP BY rule_name
