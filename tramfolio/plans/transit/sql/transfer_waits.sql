WITH calls AS (
    SELECT * FROM trip_events WHERE actual IS NOT NULL AND line_name IS NOT NULL
),
waits AS (
    SELECT arrival.row_no, min($seconds(arrival.actual, onward.actual)) AS wait
    FROM calls arrival JOIN calls onward USING (stop_name)
    WHERE arrival.passengers_off > 0
      AND onward.line_name <> arrival.line_name
      AND $seconds(arrival.actual, onward.actual) BETWEEN 120 AND 1800
    GROUP BY ALL
)
SELECT stop_name, line_name, count(*) AS arrivals, count(wait) AS connected, avg(wait) AS mean_wait
FROM calls LEFT JOIN waits USING (row_no)
WHERE passengers_off > 0
GROUP BY ALL
