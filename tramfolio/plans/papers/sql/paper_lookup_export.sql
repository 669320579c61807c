SELECT request_id, query_type, term, result_limit, count(result_no) AS result_count
FROM valid_requests LEFT JOIN answers USING (request_id)
GROUP BY ALL
