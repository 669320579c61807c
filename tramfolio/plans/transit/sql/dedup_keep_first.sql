SELECT *, count(*) OVER same_key AS copies
FROM valid_stop_events
WINDOW same_key AS (PARTITION BY trip_id, stop_name, scheduled)
QUALIFY row_no = min(row_no) OVER same_key
