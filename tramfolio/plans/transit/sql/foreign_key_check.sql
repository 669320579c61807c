WITH orphans(table_name, column_name, missing_value, row_no) AS (
    SELECT 'line_stops', 'line_name', line_name, row_no FROM first_line_stops ANTI JOIN lines USING (line_name)
    UNION ALL
    SELECT 'line_stops', 'stop_name', stop_name, row_no FROM first_line_stops ANTI JOIN stops USING (stop_name)
    UNION ALL
    SELECT 'trips', 'line_name', line_name, row_no FROM first_trips ANTI JOIN lines USING (line_name)
    UNION ALL
    SELECT 'stop_events', 'trip_id', trip_id, row_no FROM first_stop_events ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'stop_events', 'stop_name', stop_name, row_no FROM first_stop_events ANTI JOIN stops USING (stop_name)
)
SELECT table_name, column_name, missing_value, count(*) AS orphan_rows, min(row_no) AS first_row_no
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
