WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name) AS place,
           count(*) OVER (PARTITION BY trip_id) AS measured
    FROM trip_events
    WHERE actual IS NOT NULL
),
late AS (
    SELECT *, place - row_number() OVER (PARTITION BY trip_id ORDER BY place) AS run FROM numbered WHERE delay > 120
)
SELECT trip_id, arg_min(stop_name, place) AS first_stop, min(scheduled) AS first_scheduled,
       arg_max(stop_name, place) AS last_stop, count(*) AS late_events, max(delay) AS max_delay,
       max(place) < max(measured) AS recovered
FROM late
GROUP BY trip_id, run
HAVING late_events >= 3
