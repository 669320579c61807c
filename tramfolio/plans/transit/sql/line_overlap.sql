WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY line_name) AS stop_count
    FROM (SELECT DISTINCT line_name, stop_name FROM line_stops WHERE stop_name IS NOT NULL)
)
SELECT a.line_name AS line_a, b.line_name AS line_b, count(*) AS shared_stops,
       count(*) / (max(a.stop_count) + max(b.stop_count) - count(*)) AS overlap_share
FROM served a JOIN served b USING (stop_name)
WHERE a.line_name < b.line_name
GROUP BY ALL
HAVING shared_stops >= 3
