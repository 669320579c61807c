WITH matches AS (
    SELECT *, list_sort(list_intersect(keywords, ['lattice', 'signal', 'gradient'])) AS matched_keywords
    FROM papers
    WHERE list_contains(categories, 'comp.LN')
)
SELECT (row_number() OVER (ORDER BY len(matched_keywords) DESC, sort_key DESC))::INTEGER AS result_no,
       arxiv_id, title, published, matched_keywords
FROM matches
WHERE len(matched_keywords) > 0
QUALIFY result_no <= 20
