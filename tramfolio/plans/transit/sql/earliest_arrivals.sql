WITH RECURSIVE rides AS (
    SELECT a.stop_name AS here, a.scheduled AS departs, b.stop_name AS there, b.scheduled AS arrives
    FROM stop_events a JOIN stop_events b USING (trip_id)
    WHERE (a.scheduled, a.stop_name) < (b.scheduled, b.stop_name)
),
reached(stop_name, earliest_arrival) USING KEY (stop_name) AS (
    SELECT stop_name, TIMESTAMP '2025-03-03 07:00:00' FROM stops WHERE stop_name = 'Meridian Interchange'
    UNION ALL
    SELECT there, min(arrives)
    FROM reached JOIN rides ON here = reached.stop_name LEFT JOIN recurring.reached known ON known.stop_name = there
    WHERE departs >= reached.earliest_arrival AND (known.stop_name IS NULL OR arrives < known.earliest_arrival)
    GROUP BY there
)
SELECT * FROM reached
