-- Follows every trip event by event, carrying the riders aboard by the stop where they boarded.
WITH RECURSIVE calls AS (
    SELECT trip_id, stop_name, greatest(passengers_on, 0) AS boarding, greatest(passengers_off, 0) AS alighting,
           row_number() OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name) AS place
    FROM stop_events
),
loads AS (
    SELECT trip_id, place, boarding::BIGINT AS on_board, 0::DOUBLE AS leaving_share, 0::DOUBLE AS staying_share
    FROM calls
    WHERE place = 1
    UNION ALL
    SELECT calls.trip_id, calls.place, greatest(on_board - alighting, 0) + boarding,
           least(alighting, on_board) / greatest(on_board, 1), greatest(on_board - alighting, 0) / greatest(on_board, 1)
    FROM loads JOIN calls ON calls.trip_id = loads.trip_id AND calls.place = loads.place + 1
),
cohorts AS (
    SELECT trip_id, place, stop_name AS from_stop, boarding::DOUBLE AS aboard, 0::DOUBLE AS leaving FROM calls
    UNION ALL
    SELECT loads.trip_id, loads.place, from_stop, aboard * staying_share, aboard * leaving_share
    FROM cohorts JOIN loads ON loads.trip_id = cohorts.trip_id AND loads.place = cohorts.place + 1
    WHERE aboard > 0
)
SELECT from_stop, stop_name AS to_stop, sum(leaving) AS riders
FROM cohorts JOIN calls USING (trip_id, place)
WHERE leaving > 0
GROUP BY ALL
