SELECT file_no, position, arxiv_id, title, abstract, published FROM record_fields
