WITH RECURSIVE links AS (
    SELECT DISTINCT a.stop_name AS here, b.stop_name AS there
    FROM line_stops a JOIN line_stops b USING (line_name)
    WHERE a.sequence < b.sequence AND b.stop_name IS NOT NULL
),
reached(stop_name, rides) USING KEY (stop_name) AS (
    SELECT stop_name, 0 FROM stops WHERE stop_name = 'Lantern Square'
    UNION ALL
    SELECT DISTINCT there, reached.rides + 1
    FROM reached JOIN links ON here = reached.stop_name ANTI JOIN recurring.reached known ON known.stop_name = there
)
SELECT stop_name, rides, CASE WHEN rides = 0 THEN 0 ELSE rides - 1 END AS transfers
FROM stops LEFT JOIN reached USING (stop_name)
