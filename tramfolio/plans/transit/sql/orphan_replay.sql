-- Each *_matches table gives the parent that a reference stands for: itself, or the only one apart from case.
WITH line_matches AS (
    SELECT given, CASE WHEN bool_or(line_name = given) THEN given WHEN count(*) = 1 THEN min(line_name) END AS meant
    FROM (SELECT line_name AS given FROM first_line_stops UNION SELECT line_name FROM first_trips)
    JOIN lines ON $folded(line_name) = $folded(given)
    GROUP BY given
),
stop_matches AS (
    SELECT given, CASE WHEN bool_or(stop_name = given) THEN given WHEN count(*) = 1 THEN min(stop_name) END AS meant
    FROM (SELECT stop_name AS given FROM first_line_stops UNION SELECT stop_name FROM first_stop_events)
    JOIN stops ON $folded(stop_name) = $folded(given)
    GROUP BY given
),
repaired_line_stops AS (
    SELECT row_no, coalesce(l.meant, line_name) AS line_name, coalesce(s.meant, stop_name) AS stop_name, sequence,
           l.meant IS NOT NULL AND (stop_name IS NULL OR s.meant IS NOT NULL) AS matched
    FROM first_line_stops ANTI JOIN line_stops USING (row_no)
    LEFT JOIN line_matches l ON l.given = line_name
    LEFT JOIN stop_matches s ON s.given = stop_name
),
repaired_trips AS (
    SELECT row_no, trip_id, coalesce(meant, line_name) AS line_name, meant IS NOT NULL AS matched
    FROM first_trips ANTI JOIN trips USING (row_no)
    LEFT JOIN line_matches ON given = line_name
),
trip_matches AS (
    SELECT given, CASE WHEN bool_or(trip_id = given) THEN given WHEN count(*) = 1 THEN min(trip_id) END AS meant
    FROM (SELECT DISTINCT trip_id AS given FROM first_stop_events)
    JOIN (SELECT trip_id FROM trips UNION SELECT trip_id FROM repaired_trips WHERE matched)
        ON $folded(trip_id) = $folded(given)
    GROUP BY given
),
repaired_events AS (
    SELECT row_no, coalesce(t.meant, trip_id) AS trip_id, coalesce(s.meant, stop_name) AS stop_name, scheduled,
           t.meant IS NOT NULL AND s.meant IS NOT NULL AS matched
    FROM first_stop_events ANTI JOIN stop_events USING (row_no)
    LEFT JOIN trip_matches t ON t.given = trip_id
    LEFT JOIN stop_matches s ON s.given = stop_name
),
retried AS (
    SELECT 'line_stops' AS table_name, r.*, kept.row_no IS NOT NULL
        OR r.row_no > min(r.row_no) OVER (PARTITION BY line_name, sequence, matched) AS taken
    FROM repaired_line_stops r LEFT JOIN line_stops kept USING (line_name, sequence)
    UNION ALL BY NAME
    SELECT 'trips' AS table_name, *, false AS taken FROM repaired_trips
    UNION ALL BY NAME
    SELECT 'stop_events' AS table_name, r.*, kept.row_no IS NOT NULL
        OR r.row_no > min(r.row_no) OVER (PARTITION BY trip_id, stop_name, scheduled, matched) AS taken
    FROM repaired_events r LEFT JOIN stop_events kept USING (trip_id, stop_name, scheduled)
)
SELECT table_name, row_no,
       CASE WHEN NOT matched THEN 'orphan' WHEN taken THEN 'duplicate' ELSE 'restored' END AS outcome,
       line_name, trip_id, stop_name
FROM retried
