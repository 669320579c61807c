WITH fields AS (
    SELECT 'lines' AS table_name, * FROM (SELECT 1) seed(seed) LEFT JOIN raw_lines ON true
    UNION ALL BY NAME SELECT 'stops' AS table_name, * FROM (SELECT 1) seed(seed) LEFT JOIN raw_stops ON true
    UNION ALL BY NAME SELECT 'line_stops' AS table_name, * FROM (SELECT 1) seed(seed) LEFT JOIN raw_line_stops ON true
    UNION ALL BY NAME SELECT 'trips' AS table_name, * FROM (SELECT 1) seed(seed) LEFT JOIN raw_trips ON true
    UNION ALL BY NAME SELECT 'stop_events' AS table_name, * FROM (SELECT 1) seed(seed) LEFT JOIN raw_stop_events ON true
),
stripped AS (
    SELECT *, regexp_replace(value, $padding(), '', 'g') AS bare
    FROM fields UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, seed, row_no))))
)
SELECT table_name, column_name, count(row_no) AS all_values, count(row_no) - count(value) AS null_values,
       count(*) FILTER (bare = '') AS blank_values, count(*) FILTER (bare NOT IN ('', value)) AS padded_values
FROM stripped
WHERE ('raw_' || table_name, column_name) IN (SELECT table_name, column_name FROM information_schema.columns)
GROUP BY ALL
