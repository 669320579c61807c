SELECT arxiv_id, title, authors, published, categories, abstract, keywords
FROM entries
WHERE kind = 'id' AND term = 'rp-0000007'
