WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name) AS place FROM stop_events
),
runs AS (
    SELECT a.stop_name AS from_stop, b.stop_name AS to_stop,
           $seconds(a.scheduled, b.scheduled) AS planned, $seconds(a.actual, b.actual) AS taken
    FROM numbered a JOIN numbered b ON b.trip_id = a.trip_id AND b.place = a.place + 1
)
SELECT from_stop, to_stop, count(*) AS runs, avg(planned) AS mean_planned, avg(taken) AS mean_real,
       list(taken ORDER BY taken)[(count(*) + 1) // 2] AS p50_real,
       list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_real
FROM runs
WHERE taken IS NOT NULL AND from_stop <> to_stop
GROUP BY ALL
