-- uses: judged_lines
SELECT file_path, verdict, count(*) AS line_count, count(DISTINCT line_text) AS distinct_lines
FROM judged_lines
GROUP BY ALL
