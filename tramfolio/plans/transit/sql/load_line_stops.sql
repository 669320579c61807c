SELECT * EXCLUDE (row_no) FROM line_stops
