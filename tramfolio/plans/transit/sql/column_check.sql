WITH fields AS (
    SELECT 'lines' AS table_name, *
    FROM clean_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'stops', *
    FROM clean_stops UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'line_stops', *
    FROM clean_line_stops UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'trips', *
    FROM clean_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'stop_events', *
    FROM clean_stop_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
limits(column_name, max_length) AS (
    VALUES ('line_name', 50), ('vehicle_type', 10), ('stop_name', 100), ('trip_id', 20), ('vehicle_id', 50)
),
optional(table_name, column_name) AS (
    VALUES ('line_stops', 'stop_name'), ('trips', 'line_name'), ('trips', 'scheduled_departure'),
           ('trips', 'vehicle_id'), ('stop_events', 'actual')
)
SELECT table_name, row_no, column_name, 'required' AS violation
FROM fields ANTI JOIN optional USING (table_name, column_name)
WHERE value IS NULL
UNION ALL
SELECT table_name, row_no, column_name, 'too_long'
FROM fields JOIN limits USING (column_name)
WHERE length(value) > max_length
