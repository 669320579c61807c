SELECT line_name, count(*) AS delay_count
FROM trip_events
WHERE delay > 120
GROUP BY ALL
ORDER BY delay_count DESC, line_name NULLS LAST
