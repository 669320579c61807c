WITH places AS (
    SELECT stop_name, latitude, longitude, list(line_name) AS line_names
    FROM stops JOIN line_stops USING (stop_name)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT a.stop_name AS stop_a, b.stop_name AS stop_b,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS metres
FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.004 AND a.latitude + 0.004
WHERE a.stop_name < b.stop_name AND metres <= 400 AND NOT list_has_any(a.line_names, b.line_names)
