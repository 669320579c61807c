WITH spans AS (
    SELECT vehicle_id, trip_id, line_name, min(actual) AS first_seen, max(actual) AS last_seen
    FROM trip_events
    WHERE actual IS NOT NULL AND vehicle_id IS NOT NULL
    GROUP BY ALL
),
slices AS (
    SELECT vehicle_id, moment, lead(moment) OVER (PARTITION BY vehicle_id ORDER BY moment) AS next_moment
    FROM (SELECT vehicle_id, first_seen AS moment FROM spans UNION SELECT vehicle_id, last_seen FROM spans)
),
covered AS (
    SELECT vehicle_id, sum($seconds(moment, next_moment)) AS service_seconds
    FROM slices
    WHERE EXISTS (
        FROM spans WHERE spans.vehicle_id = slices.vehicle_id AND first_seen <= moment AND next_moment <= last_seen
    )
    GROUP BY ALL
),
flagged AS (
    SELECT *, EXISTS (
        FROM spans earlier
        WHERE earlier.vehicle_id = spans.vehicle_id
          AND (earlier.first_seen, earlier.trip_id) < (spans.first_seen, spans.trip_id)
          AND spans.first_seen < earlier.last_seen
    ) AS overlapping
    FROM spans
)
SELECT vehicle_id, count(*) AS trips, count(DISTINCT line_name) AS line_count,
       coalesce(max(service_seconds), 0) AS service_seconds, count(*) FILTER (overlapping) AS overlapping_trips
FROM flagged LEFT JOIN covered USING (vehicle_id)
GROUP BY ALL
