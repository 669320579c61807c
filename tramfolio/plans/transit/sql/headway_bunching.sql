WITH calls AS (
    SELECT DISTINCT ON (trip_id, stop_name) *
    FROM trip_events
    WHERE actual IS NOT NULL AND line_name IS NOT NULL
    ORDER BY scheduled
),
followed AS (
    SELECT *, lag(scheduled) OVER day AS scheduled_before, lag(actual) OVER day AS actual_before
    FROM calls
    WINDOW day AS (PARTITION BY line_name, stop_name, scheduled::DATE ORDER BY scheduled, trip_id)
),
gaps AS (
    SELECT line_name, stop_name,
           $seconds(scheduled_before, scheduled) AS planned, $seconds(actual_before, actual) AS taken
    FROM followed
    WHERE scheduled_before IS NOT NULL
)
SELECT line_name, stop_name, count(*) AS headways, count(*) FILTER (planned > 0 AND taken < planned / 4) AS bunched,
       avg(planned) AS mean_planned_gap, avg(taken) AS mean_real_gap
FROM gaps
GROUP BY ALL
