SELECT arxiv_id, title, authors, published, categories, abstract, keywords
FROM entries
WHERE kind = 'author' AND term = 'Ilvane Korruvex'
ORDER BY sort_key DESC
