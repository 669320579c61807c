SELECT trip_id, stop_name, sequence, scheduled, actual
FROM trip_events JOIN line_stops USING (line_name, stop_name)
WHERE trip_id = 'T0001'
ORDER BY sequence, scheduled
