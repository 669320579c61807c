SELECT 'lines' AS table_name, later.row_no, winner.row_no AS first_row_no,
       later.vehicle_type <> winner.vehicle_type AS conflicting
FROM valid_lines later JOIN lines winner USING (line_name)
WHERE later.row_no > winner.row_no
UNION ALL
SELECT 'stops', later.row_no, winner.row_no, later.latitude <> winner.latitude OR later.longitude <> winner.longitude
FROM valid_stops later JOIN stops winner USING (stop_name)
WHERE later.row_no > winner.row_no
UNION ALL
SELECT 'line_stops', later.row_no, winner.row_no,
       later.stop_name IS DISTINCT FROM winner.stop_name OR later.time_offset <> winner.time_offset
FROM valid_line_stops later JOIN first_line_stops winner USING (line_name, sequence)
WHERE later.row_no > winner.row_no
UNION ALL
SELECT 'trips', later.row_no, winner.row_no,
       later.line_name IS DISTINCT FROM winner.line_name
       OR later.scheduled_departure IS DISTINCT FROM winner.scheduled_departure
       OR later.vehicle_id IS DISTINCT FROM winner.vehicle_id
FROM valid_trips later JOIN first_trips winner USING (trip_id)
WHERE later.row_no > winner.row_no
UNION ALL
SELECT 'stop_events', later.row_no, winner.row_no,
       later.actual IS DISTINCT FROM winner.actual
       OR later.passengers_on <> winner.passengers_on
       OR later.passengers_off <> winner.passengers_off
FROM valid_stop_events later JOIN first_stop_events winner USING (trip_id, stop_name, scheduled)
WHERE later.row_no > winner.row_no
