WITH fields AS (
    SELECT 'stops' AS table_name, row_no, name, value FROM (UNPIVOT clean_stops ON latitude, longitude)
    UNION ALL
    SELECT 'line_stops', row_no, name, value FROM (UNPIVOT clean_line_stops ON sequence, time_offset)
    UNION ALL
    SELECT 'trips', row_no, name, value FROM (UNPIVOT clean_trips ON scheduled_departure)
    UNION ALL
    SELECT 'stop_events', row_no, name, value
    FROM (UNPIVOT clean_stop_events ON scheduled, actual, passengers_on, passengers_off)
)
SELECT table_name, row_no, name AS column_name, value AS bad_value
FROM fields
WHERE CASE
    WHEN name IN ('latitude', 'longitude') THEN $coordinate(value) IS NULL
    WHEN name IN ('scheduled_departure', 'scheduled', 'actual') THEN $timestamp(value) IS NULL
    ELSE $integer(value) IS NULL
END
