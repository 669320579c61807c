SELECT request_id, result_no, arxiv_id, published, title FROM answers
