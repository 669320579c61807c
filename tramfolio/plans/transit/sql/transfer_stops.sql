SELECT stop_name, count(*) AS line_count
FROM (SELECT DISTINCT stop_name, line_name FROM line_stops)
GROUP BY ALL
HAVING line_count >= 2
ORDER BY line_count DESC, stop_name NULLS LAST
