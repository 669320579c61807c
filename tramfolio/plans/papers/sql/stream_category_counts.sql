WITH compared AS (
    SELECT categories, lag(categories, 1, []) OVER history AS earlier, lead(file_no) OVER history IS NULL AS is_current
    FROM tokenised
    WINDOW history AS (PARTITION BY arxiv_id ORDER BY file_no, position)
),
touched AS (
    SELECT category, is_current, list_contains(categories, category) AS has, list_contains(earlier, category) AS had
    FROM (SELECT *, unnest(list_distinct(categories || earlier)) AS category FROM compared)
)
SELECT category, count(*) FILTER (has AND is_current) AS papers,
       count(*) FILTER (has AND NOT had) AS additions, count(*) FILTER (had AND NOT has) AS removals
FROM touched
WHERE category <> ''
GROUP BY ALL
