SELECT trip_id, line_name, count(scheduled) AS event_count,
       coalesce(sum(passengers_on::BIGINT - passengers_off), 0)::BIGINT AS on_board,
       last(stop_name ORDER BY actual, scheduled, stop_name) FILTER (actual IS NOT NULL) AS last_stop,
       max(actual) AS last_actual
FROM trips LEFT JOIN stop_events USING (trip_id)
GROUP BY ALL
