WITH calls AS (
    SELECT trip_id, line_name, sequence, stop_name, scheduled_departure + to_minutes(time_offset) AS scheduled
    FROM trips JOIN line_stops USING (line_name)
    WHERE scheduled_departure IS NOT NULL AND stop_name IS NOT NULL
)
SELECT trip_id, line_name, sequence, stop_name, scheduled AS planned, row_no IS NOT NULL AS observed,
       actual, passengers_on, passengers_off
FROM calls LEFT JOIN stop_events USING (trip_id, stop_name, scheduled)
