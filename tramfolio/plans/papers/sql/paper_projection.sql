SELECT arxiv_id, title, authors, published, categories, abstract, keywords FROM papers
