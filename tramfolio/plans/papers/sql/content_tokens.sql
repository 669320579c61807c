SELECT file_no, position, arxiv_id, tokens FROM tokenised
