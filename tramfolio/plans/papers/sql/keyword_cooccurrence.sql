WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS own_papers
    FROM (SELECT arxiv_id, unnest(keywords) AS keyword FROM papers)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS papers,
       count(*) * (SELECT count(*) FROM papers) / max(a.own_papers * b.own_papers) AS lift
FROM tagged a JOIN tagged b USING (arxiv_id)
WHERE a.keyword < b.keyword
GROUP BY a.keyword, b.keyword
HAVING count(*) >= 3
