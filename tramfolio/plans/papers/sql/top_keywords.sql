SELECT file_no, position, arxiv_id, keywords FROM versions
