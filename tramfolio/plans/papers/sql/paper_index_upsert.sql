SELECT kind, term, arxiv_id, sort_key, file_no, position, title,
       CASE WHEN NOT is_later THEN 'kept' WHEN bool_and(is_later) OVER same THEN 'inserted' ELSE 'replaced' END
           AS outcome
FROM (SELECT *, delivered_at >= TIMESTAMP '2024-01-01' AS is_later FROM writes)
WINDOW same AS (PARTITION BY kind, term, slot)
QUALIFY row_number() OVER (same ORDER BY is_later DESC, file_no DESC, position DESC) = 1
