SELECT * EXCLUDE (row_no) FROM stops
