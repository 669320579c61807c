SELECT line_name, avg(activity) AS avg_passengers
FROM trip_events
GROUP BY ALL
ORDER BY line_name NULLS LAST
