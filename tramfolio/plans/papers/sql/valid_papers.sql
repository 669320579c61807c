SELECT file_no, count(arxiv_id) FILTER (published <> '') AS kept, count(*) - count(arxiv_id) AS without_id,
       count(arxiv_id) FILTER (published = '') AS without_date
FROM record_fields
GROUP BY file_no
