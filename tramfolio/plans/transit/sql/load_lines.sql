SELECT * EXCLUDE (row_no) FROM lines
