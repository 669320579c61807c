WITH calls AS (
    SELECT trip_id, line_name, scheduled_departure, sequence, stop_name,
           scheduled_departure + to_minutes(time_offset) AS scheduled
    FROM trips JOIN line_stops USING (line_name)
    WHERE scheduled_departure IS NOT NULL AND stop_name IS NOT NULL
),
judged AS (
    SELECT trip_id, line_name, scheduled_departure, scheduled_departure::DATE AS service_date,
           count(*) AS planned, count(row_no) AS made,
           first(row_no IS NULL ORDER BY sequence) OR last(row_no IS NULL ORDER BY sequence) AS lacks_an_end
    FROM calls LEFT JOIN stop_events USING (trip_id, stop_name, scheduled)
    GROUP BY ALL
),
spaced AS (
    SELECT *, lag(scheduled_departure) OVER (
        PARTITION BY line_name, service_date, made > 0 ORDER BY scheduled_departure
    ) AS departure_before
    FROM judged
)
SELECT line_name, service_date, count(*) AS planned_trips,
       count(*) FILTER (made = 0) AS missed_trips,
       count(*) FILTER (made > 0 AND lacks_an_end) AS short_trips,
       count(*) FILTER (made < planned AND NOT lacks_an_end) AS skipping_trips,
       count(*) FILTER (made = planned) AS complete_trips,
       sum(planned)::BIGINT AS planned_calls, sum(planned - made)::BIGINT AS missed_calls,
       max($seconds(departure_before, scheduled_departure)) FILTER (made > 0) AS longest_gap
FROM spaced
GROUP BY ALL
