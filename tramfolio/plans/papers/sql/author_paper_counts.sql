SELECT author, count(*) AS papers, count(*) FILTER (authors[1] = author) AS first_author_papers,
       len([category FOR category IN list_distinct(flatten(list(categories))) IF category <> '']) AS category_count,
       min(published) AS first_published, max(published) AS last_published
FROM bylines
GROUP BY author
