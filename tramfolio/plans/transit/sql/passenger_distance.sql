WITH departures AS (
    SELECT line_name, stop_name, lead(stop_name) OVER along AS next_stop,
           greatest(sum(passengers_on::BIGINT - passengers_off) OVER along, 0) AS riders
    FROM trip_events
    WINDOW along AS (PARTITION BY trip_id ORDER BY scheduled, stop_name)
),
places AS (
    SELECT * FROM stops WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
legs AS (
    SELECT line_name, riders, 2 * 6371 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    )) AS km
    FROM departures
    LEFT JOIN places a ON a.stop_name = departures.stop_name
    LEFT JOIN places b ON b.stop_name = next_stop
    WHERE next_stop IS NOT NULL
)
SELECT line_name, count(*) AS legs, count(km) AS measured_legs, coalesce(sum(km), 0) AS vehicle_km,
       coalesce(sum(km * riders), 0) AS passenger_km, sum(km * riders) / nullif(sum(km), 0) AS mean_load
FROM legs
GROUP BY line_name
