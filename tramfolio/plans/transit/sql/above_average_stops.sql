SELECT stop_name, sum(passengers_on)::BIGINT AS total_boardings
FROM trip_events
GROUP BY stop_name
QUALIFY total_boardings > avg(total_boardings) OVER ()
ORDER BY total_boardings DESC, stop_name
