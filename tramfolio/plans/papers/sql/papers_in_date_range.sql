SELECT arxiv_id, title, authors, published, categories, abstract, keywords
FROM entries
WHERE kind = 'category'
  AND term = 'comp.LN'
  AND sort_key BETWEEN '2024-01-15T00:00:00Z' AND '2024-02-15T23:59:59Z#zzzzzz'
ORDER BY sort_key
