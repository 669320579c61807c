SELECT file_no, position, arxiv_id, title, abstract, authors, categories, published FROM tokenised
