WITH RECURSIVE hops AS (
    SELECT lag(stop_name) OVER line AS here, stop_name AS there,
           greatest(time_offset::BIGINT - lag(time_offset) OVER line, 0) AS taken
    FROM line_stops
    WHERE stop_name IS NOT NULL
    WINDOW line AS (PARTITION BY line_name ORDER BY sequence)
),
reached(stop_name, travel_minutes) USING KEY (stop_name) AS (
    SELECT stop_name, 0::BIGINT FROM stops WHERE stop_name = 'Meridian Interchange'
    UNION ALL
    SELECT there, min(reached.travel_minutes + taken)
    FROM reached JOIN hops ON here = reached.stop_name LEFT JOIN recurring.reached known ON known.stop_name = there
    WHERE known.stop_name IS NULL OR reached.travel_minutes + taken < known.travel_minutes
    GROUP BY there
)
SELECT * FROM reached
