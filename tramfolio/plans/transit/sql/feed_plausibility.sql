WITH positions AS (
    SELECT *,
           lag(time_offset) OVER (PARTITION BY line_name ORDER BY sequence) AS offset_before,
           min(sequence) OVER (PARTITION BY line_name, stop_name) AS first_sequence
    FROM line_stops
),
routed AS (
    SELECT line_name, EXISTS (
        FROM line_stops route WHERE route.line_name = event.line_name AND route.stop_name = event.stop_name
    ) AS on_route
    FROM trip_events event
)
SELECT 'coordinate_range' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS rows_flagged
FROM stops
UNION ALL
SELECT 'negative_offset', count(*), count(*) FILTER (time_offset < 0) FROM positions
UNION ALL
SELECT 'falling_offset', count(*), count(*) FILTER (time_offset < offset_before) FROM positions
UNION ALL
SELECT 'repeated_stop', count(*), count(stop_name) FILTER (sequence > first_sequence) FROM positions
UNION ALL
SELECT 'negative_count', count(*), count(*) FILTER (least(passengers_on, passengers_off) < 0) FROM stop_events
UNION ALL
SELECT 'off_route', count(*), count(line_name) FILTER (NOT on_route) FROM routed
