WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(length - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id
), links AS (
    SELECT pair.doc_id, pair.other_id
    FROM intersections AS pair
    JOIN sizes AS one ON one.doc_id = pair.doc_id
    JOIN sizes AS other ON other.doc_id = pair.other_id
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
), components AS (
    SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
