SELECT arxiv_id, title, authors, published, categories, abstract, keywords
FROM entries
WHERE kind = 'keyword' AND term = 'lattice'
ORDER BY sort_key DESC
LIMIT 20
