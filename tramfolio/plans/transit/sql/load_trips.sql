SELECT * EXCLUDE (row_no) FROM trips
