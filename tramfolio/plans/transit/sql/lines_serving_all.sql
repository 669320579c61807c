SELECT line_name
FROM line_stops
GROUP BY ALL
HAVING list_has_all(list(stop_name), ['Meridian Interchange', 'Lantern Square'])
ORDER BY line_name
