SELECT trip_id, count(*) FILTER (delay > 120) AS delayed_stop_count
FROM trip_events
GROUP BY ALL
HAVING delayed_stop_count >= 3
ORDER BY delayed_stop_count DESC, trip_id
