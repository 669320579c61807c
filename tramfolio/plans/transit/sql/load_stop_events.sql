SELECT * EXCLUDE (row_no) FROM stop_events
