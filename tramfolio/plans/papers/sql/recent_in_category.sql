SELECT arxiv_id, title, authors, published, categories, abstract, keywords
FROM entries
WHERE kind = 'category' AND term = 'comp.LN'
ORDER BY sort_key DESC
LIMIT 20
