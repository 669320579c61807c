WITH rides AS (
    SELECT a.stop_name AS from_stop, b.stop_name AS to_stop, line_name, b.time_offset::BIGINT - a.time_offset AS taken
    FROM line_stops a JOIN line_stops b USING (line_name)
    WHERE a.sequence < b.sequence AND a.stop_name <> b.stop_name
)
SELECT from_stop, to_stop, count(DISTINCT line_name) AS line_count, min(taken) AS min_minutes,
       first(line_name ORDER BY taken, line_name) AS fastest_line
FROM rides
WHERE taken >= 0
GROUP BY ALL
