-- The load rules, as common table expressions that the other statements in this folder build on.
-- For each table: clean_* holds stripped text, valid_* typed valid rows, first_* the first row per key,
-- and the plain name the rows whose parents are loaded.
clean_lines AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no)), $padding(), '', 'g'), '')
    FROM raw_lines
),
clean_stops AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no)), $padding(), '', 'g'), '')
    FROM raw_stops
),
clean_line_stops AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no)), $padding(), '', 'g'), '')
    FROM raw_line_stops
),
clean_trips AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no)), $padding(), '', 'g'), '')
    FROM raw_trips
),
clean_stop_events AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no)), $padding(), '', 'g'), '')
    FROM raw_stop_events
),
valid_lines AS (
    SELECT * FROM clean_lines WHERE length(line_name) <= 50 AND length(vehicle_type) <= 10
),
valid_stops AS (
    SELECT row_no, stop_name, $coordinate(latitude) AS latitude, $coordinate(longitude) AS longitude
    FROM clean_stops
    WHERE length(stop_name) <= 100 AND $coordinate(latitude) IS NOT NULL AND $coordinate(longitude) IS NOT NULL
),
valid_line_stops AS (
    SELECT row_no, line_name, stop_name, $integer(sequence) AS sequence, $integer(time_offset) AS time_offset
    FROM clean_line_stops
    WHERE length(line_name) <= 50
      AND coalesce(length(stop_name), 0) <= 100
      AND $integer(sequence) IS NOT NULL
      AND $integer(time_offset) IS NOT NULL
),
valid_trips AS (
    SELECT row_no, trip_id, line_name, $timestamp(scheduled_departure) AS scheduled_departure, vehicle_id
    FROM clean_trips
    WHERE length(trip_id) <= 20
      AND coalesce(length(line_name), 0) <= 50
      AND coalesce(length(vehicle_id), 0) <= 50
      AND (scheduled_departure IS NULL OR $timestamp(scheduled_departure) IS NOT NULL)
),
valid_stop_events AS (
    SELECT row_no, trip_id, stop_name, $timestamp(scheduled) AS scheduled, $timestamp(actual) AS actual,
           $integer(passengers_on) AS passengers_on, $integer(passengers_off) AS passengers_off
    FROM clean_stop_events
    WHERE length(trip_id) <= 20
      AND length(stop_name) <= 100
      AND $timestamp(scheduled) IS NOT NULL
      AND (actual IS NULL OR $timestamp(actual) IS NOT NULL)
      AND $integer(passengers_on) IS NOT NULL
      AND $integer(passengers_off) IS NOT NULL
),
first_line_stops AS (
    SELECT DISTINCT ON (line_name, sequence) * FROM valid_line_stops ORDER BY row_no
),
first_trips AS (
    SELECT DISTINCT ON (trip_id) * FROM valid_trips ORDER BY row_no
),
first_stop_events AS (
    SELECT DISTINCT ON (trip_id, stop_name, scheduled) * FROM valid_stop_events ORDER BY row_no
),
lines AS (
    SELECT DISTINCT ON (line_name) * FROM valid_lines ORDER BY row_no
),
stops AS (
    SELECT DISTINCT ON (stop_name) * FROM valid_stops ORDER BY row_no
),
line_stops AS (
    SELECT * FROM first_line_stops
    WHERE line_name IN (SELECT line_name FROM lines)
      AND (stop_name IS NULL OR stop_name IN (SELECT stop_name FROM stops))
),
trips AS (
    SELECT * FROM first_trips WHERE line_name IS NULL OR line_name IN (SELECT line_name FROM lines)
),
stop_events AS (
    SELECT * FROM first_stop_events
    WHERE trip_id IN (SELECT trip_id FROM trips) AND stop_name IN (SELECT stop_name FROM stops)
),
trip_events AS (
    SELECT stop_events.*, line_name, vehicle_id,
           $seconds(scheduled, actual) AS delay,
           passengers_on::BIGINT + passengers_off AS activity
    FROM stop_events JOIN trips USING (trip_id)
)
