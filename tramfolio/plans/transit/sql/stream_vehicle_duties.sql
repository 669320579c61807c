WITH paused AS (
    SELECT *, actual - lag(actual) OVER (PARTITION BY vehicle_id ORDER BY actual, row_no) > INTERVAL 30 MINUTE AS opens
    FROM trip_events
    WHERE actual IS NOT NULL AND vehicle_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY actual, row_no) AS duty_no FROM paused
)
SELECT vehicle_id, min(actual) AS duty_start, max(actual) AS duty_end, count(*) AS event_count,
       count(DISTINCT trip_id) AS trips, sum(passengers_on)::BIGINT AS boardings
FROM numbered
GROUP BY vehicle_id, duty_no
