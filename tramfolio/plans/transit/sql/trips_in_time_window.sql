SELECT * EXCLUDE (row_no, vehicle_id)
FROM trips
WHERE hour(scheduled_departure) IN (7, 8)
ORDER BY scheduled_departure, trip_id
