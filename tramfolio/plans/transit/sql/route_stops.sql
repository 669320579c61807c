SELECT stop_name, sequence, time_offset
FROM line_stops
WHERE line_name = 'Route 20' AND stop_name IS NOT NULL
ORDER BY sequence
