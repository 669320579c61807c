SELECT * EXCLUDE (row_no), row_no FROM stop_events
