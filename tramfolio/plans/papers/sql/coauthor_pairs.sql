SELECT a.author AS author_a, b.author AS author_b, count(*) AS papers, max(a.published) AS last_published
FROM bylines a JOIN bylines b USING (arxiv_id)
WHERE a.author < b.author
GROUP BY ALL
