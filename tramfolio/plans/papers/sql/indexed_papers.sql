-- From JSON files to index entries, as common table expressions that the other statements in this folder build on.
record_arrays AS (
    SELECT file_no, delivered_at,
           CASE
               WHEN json_type(document) = 'ARRAY' THEN document
               WHEN json_exists(document, '$.papers') THEN document -> '$.papers'
               ELSE document -> '$.results'
           END AS holder
    FROM (SELECT *, try_cast(content AS JSON) AS document FROM paper_files)
),
records AS (
    SELECT file_no, delivered_at, generate_subscripts(elements, 1)::INTEGER AS position,
           coalesce(unnest(elements), 'null') AS record
    FROM (SELECT *, json_extract(holder, '$[*]') AS elements FROM record_arrays WHERE json_type(holder) = 'ARRAY')
),
record_fields AS (
    SELECT file_no, position, delivered_at,
           regexp_replace(coalesce($present(arxiv_id), $present(id), $present(paper_id)), $padding(), '', 'g')
               AS arxiv_id,
           regexp_replace(coalesce($present(title), ''), $padding(), '', 'g') AS title,
           regexp_replace(coalesce($present(abstract), $present(summary), ''), $padding(), '', 'g') AS abstract,
           $authors() AS authors,
           $categories() AS categories,
           regexp_replace(coalesce($present(published), ''), $padding(), '', 'g') AS published
    FROM records
),
tokenised AS (
    SELECT *, [
        word FOR word IN regexp_extract_all(lower(replace(abstract, 'İ', 'i ')), '[a-z]{3,}')
        IF NOT list_contains($stopwords(), word)
    ] AS tokens
    FROM record_fields
    WHERE arxiv_id IS NOT NULL AND published <> ''
),
token_counts AS (
    SELECT file_no, position, token, count(*) AS occurrences, min(place) AS first_place
    FROM (SELECT file_no, position, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised)
    GROUP BY ALL
),
ranked_tokens AS (
    SELECT file_no, position, list(token ORDER BY occurrences DESC, first_place) AS ranked
    FROM token_counts
    GROUP BY ALL
),
versions AS (
    SELECT tokenised.*, coalesce(ranked[1:10], []) AS keywords, published || '#' || arxiv_id AS sort_key
    FROM tokenised LEFT JOIN ranked_tokens USING (file_no, position)
),
papers AS (
    SELECT DISTINCT ON (arxiv_id) * FROM versions ORDER BY file_no DESC, position DESC
),
bylines AS (
    SELECT * FROM (SELECT unnest(list_distinct(authors)) AS author, * FROM papers) WHERE author <> ''
),
writes AS (
    SELECT 'category' AS kind, unnest(categories) AS term, sort_key AS slot, * FROM versions
    UNION ALL SELECT 'author', unnest(authors), arxiv_id, * FROM versions
    UNION ALL SELECT 'keyword', unnest(keywords), arxiv_id, * FROM versions
    UNION ALL SELECT 'id', arxiv_id, arxiv_id, * FROM versions
),
entries AS (
    SELECT DISTINCT ON (kind, term, slot) * FROM writes ORDER BY file_no DESC, position DESC
),
valid_requests AS (
    SELECT request_id, command, query_type, kind, start_date, end_date,
           CASE WHEN command = 'keyword' THEN lower(term) ELSE term END AS term,
           CASE WHEN command IN ('recent', 'keyword') THEN coalesce(max_results, 20) END AS result_limit
    FROM paper_requests JOIN (
        VALUES ('recent', 'recent_in_category', 'category'), ('author', 'papers_by_author', 'author'),
               ('get', 'get_paper_by_id', 'id'), ('daterange', 'papers_in_date_range', 'category'),
               ('keyword', 'papers_by_keyword', 'keyword')
    ) commands(command, query_type, kind) USING (command)
    WHERE term IS NOT NULL
      AND coalesce(result_limit, 1) >= 1
      AND (command <> 'daterange' OR start_date || end_date IS NOT NULL)
),
answers AS (
    SELECT request_id, arxiv_id, published, title, (row_number() OVER (
        PARTITION BY request_id ORDER BY CASE WHEN command = 'daterange' THEN sort_key END, sort_key DESC
    ))::INTEGER AS result_no
    FROM valid_requests JOIN entries USING (kind, term)
    WHERE command <> 'daterange' OR sort_key BETWEEN start_date || 'T00:00:00Z' AND end_date || 'T23:59:59Z#zzzzzz'
    QUALIFY result_limit IS NULL OR result_no <= result_limit
)
