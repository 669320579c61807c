SELECT stop_name, sum(activity)::BIGINT AS total_activity
FROM trip_events
GROUP BY ALL
ORDER BY total_activity DESC, stop_name
LIMIT 10
