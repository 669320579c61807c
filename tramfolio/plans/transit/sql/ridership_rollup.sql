SELECT (3 - grouping(vehicle_type) - grouping(line_name) - grouping(hour_of_day))::INTEGER AS depth,
       vehicle_type, line_name, hour_of_day,
       count(DISTINCT trip_id) AS trips, count(*) AS event_count,
       sum(passengers_on)::BIGINT AS boardings, sum(passengers_off)::BIGINT AS alightings
FROM (SELECT *, hour(scheduled)::INTEGER AS hour_of_day FROM trip_events) LEFT JOIN lines USING (line_name)
GROUP BY ROLLUP (vehicle_type, line_name, hour_of_day)
HAVING event_count > 0
