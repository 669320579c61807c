SELECT trip_id, line_name, row_no, stop_name, scheduled, actual
FROM trip_events
WHERE delay > 120
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY row_no) = 3
