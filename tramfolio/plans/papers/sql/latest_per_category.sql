SELECT term AS category, (row_number() OVER (PARTITION BY term ORDER BY sort_key DESC))::INTEGER AS result_no,
       arxiv_id, published, title
FROM entries
WHERE kind = 'category'
QUALIFY result_no <= 20
