SELECT line_name, date_trunc('hour', scheduled) AS window_start, count(*) AS event_count,
       count(actual) AS measured_events, count(*) FILTER (delay > 120) AS delay_count
FROM trip_events
GROUP BY ALL
