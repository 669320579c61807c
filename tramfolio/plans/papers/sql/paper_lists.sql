SELECT file_no, position, authors, categories FROM record_fields
