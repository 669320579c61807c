WITH quarterly AS (
    SELECT published[1:4]::INTEGER AS pub_year, (published[6:7]::INTEGER + 2) // 3 AS quarter_no, keyword,
           count(*) AS papers
    FROM (SELECT unnest(keywords) AS keyword, published FROM papers)
    WHERE regexp_matches(published, '^\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
),
compared AS (
    SELECT printf('%04d-Q%d', now.pub_year, now.quarter_no) AS pub_quarter, now.keyword, now.papers,
           coalesce(earlier.papers, 0) AS previous_papers
    FROM quarterly now
    LEFT JOIN quarterly earlier
        ON earlier.keyword = now.keyword
        AND 4 * earlier.pub_year + earlier.quarter_no + 1 = 4 * now.pub_year + now.quarter_no
)
SELECT pub_quarter,
       (row_number() OVER (PARTITION BY pub_quarter ORDER BY papers - previous_papers DESC, keyword))::INTEGER
           AS trend_rank,
       keyword, papers, previous_papers
FROM compared
WHERE papers > previous_papers
QUALIFY trend_rank <= 10
