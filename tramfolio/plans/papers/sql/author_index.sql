SELECT kind, term, arxiv_id, sort_key, file_no, position FROM writes WHERE kind = 'author'
