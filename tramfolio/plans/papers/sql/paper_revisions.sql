WITH compared AS (
    SELECT arxiv_id, file_no, position, delivered_at, row_number() OVER history AS version_no, [
        CASE WHEN title <> lag(title) OVER history THEN 'title' END,
        CASE WHEN abstract <> lag(abstract) OVER history THEN 'abstract' END,
        CASE WHEN authors <> lag(authors) OVER history THEN 'authors' END,
        CASE WHEN categories <> lag(categories) OVER history THEN 'categories' END,
        CASE WHEN published <> lag(published) OVER history THEN 'published' END
    ] AS changes
    FROM tokenised
    WINDOW history AS (PARTITION BY arxiv_id ORDER BY file_no, position)
)
SELECT arxiv_id, (row_number() OVER revisions)::INTEGER AS revision_no, file_no, position,
       [field FOR field IN changes IF field IS NOT NULL] AS changed_fields,
       delivered_at AS valid_from, lead(delivered_at) OVER revisions AS valid_to
FROM compared
WHERE version_no = 1 OR list_count(changes) > 0
WINDOW revisions AS (PARTITION BY arxiv_id ORDER BY file_no, position)
