SELECT kind, term, arxiv_id, sort_key, file_no, position, title FROM entries
