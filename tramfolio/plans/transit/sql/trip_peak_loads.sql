WITH loads AS (
    SELECT *, sum(passengers_on::BIGINT - passengers_off) OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name)
        AS on_board
    FROM trip_events
)
SELECT trip_id, line_name, sum(passengers_on)::BIGINT AS boardings, max(on_board)::BIGINT AS peak_load,
       first(stop_name ORDER BY on_board DESC, scheduled, stop_name) AS peak_stop,
       last(on_board ORDER BY scheduled, stop_name)::BIGINT AS final_load
FROM loads
GROUP BY ALL
