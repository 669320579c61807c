WITH tables(step, table_name, kept) AS (
    VALUES (1, 'lines', (SELECT count(*) FROM lines)),
           (2, 'stops', (SELECT count(*) FROM stops)),
           (3, 'line_stops', (SELECT count(*) FROM line_stops)),
           (4, 'trips', (SELECT count(*) FROM trips)),
           (5, 'stop_events', (SELECT count(*) FROM stop_events)),
           (6, NULL, 0)
),
rejected(step, row_no) AS (
    SELECT 1, row_no FROM raw_lines ANTI JOIN lines USING (row_no)
    UNION ALL SELECT 2, row_no FROM raw_stops ANTI JOIN valid_stops USING (row_no)
    UNION ALL SELECT 3, row_no FROM raw_line_stops ANTI JOIN valid_line_stops USING (row_no)
    UNION ALL SELECT 3, row_no FROM first_line_stops ANTI JOIN line_stops USING (row_no)
    UNION ALL SELECT 4, row_no FROM raw_trips ANTI JOIN valid_trips USING (row_no)
    UNION ALL SELECT 4, row_no FROM first_trips ANTI JOIN trips USING (row_no)
    UNION ALL SELECT 5, row_no FROM raw_stop_events ANTI JOIN valid_stop_events USING (row_no)
    UNION ALL SELECT 5, row_no FROM first_stop_events ANTI JOIN stop_events USING (row_no)
),
runs AS (
    SELECT step, table_name AS failed_table, min(row_no) AS first_bad_row, count(row_no) AS bad_rows
    FROM tables LEFT JOIN rejected USING (step)
    GROUP BY ALL
    HAVING bad_rows > 0 OR step = 6
)
SELECT (row_number() OVER (ORDER BY step))::INTEGER AS run_no, failed_table, first_bad_row, bad_rows,
       step - 1 AS tables_committed,
       (SELECT coalesce(sum(kept), 0) FROM tables WHERE tables.step < runs.step)::BIGINT AS rows_committed
FROM runs
