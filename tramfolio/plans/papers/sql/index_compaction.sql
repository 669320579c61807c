SELECT kind, term, arxiv_id, entries.sort_key, entries.file_no, entries.position, papers.file_no AS current_file_no
FROM entries JOIN papers USING (arxiv_id)
WHERE (entries.file_no, entries.position) <> (papers.file_no, papers.position)
