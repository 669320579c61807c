WITH monthly AS (
    SELECT category, published[1:7] AS pub_month, count(*) AS papers
    FROM (SELECT unnest(list_distinct(categories)) AS category, published FROM papers)
    WHERE category <> '' AND regexp_matches(published, '^\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT now.*,
       (sum(now.papers) OVER (PARTITION BY now.category ORDER BY now.pub_month))::BIGINT AS cumulative_papers,
       now.papers / year_ago.papers - 1 AS yearly_growth
FROM monthly now
LEFT JOIN monthly year_ago
    ON year_ago.category = now.category
    AND year_ago.pub_month = printf('%04d', now.pub_month[1:4]::INTEGER - 1) || now.pub_month[5:7]
