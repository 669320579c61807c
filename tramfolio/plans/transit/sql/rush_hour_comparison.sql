WITH per_trip AS (
    SELECT trip_id, trips.line_name, hour(scheduled_departure) AS departure_hour,
           count(scheduled) AS events, sum(activity) AS riders, count(*) FILTER (delay > 120) AS late
    FROM trips LEFT JOIN trip_events USING (trip_id)
    GROUP BY ALL
)
SELECT line_name,
       CASE
           WHEN departure_hour IS NULL THEN 'unknown'
           WHEN departure_hour IN (7, 8) THEN 'morning_rush'
           ELSE 'other'
       END AS day_period,
       count(*) AS trips,
       sum(events)::BIGINT AS event_count,
       sum(riders) / sum(events) AS avg_passengers,
       sum(late)::BIGINT AS late_events,
       count(*) FILTER (late >= 3) AS delayed_trips
FROM per_trip
GROUP BY ALL
