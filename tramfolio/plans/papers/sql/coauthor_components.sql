WITH RECURSIVE links AS (
    SELECT DISTINCT a.author AS here, b.author AS there FROM bylines a JOIN bylines b USING (arxiv_id)
),
labels(author, component) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM bylines
    UNION ALL
    SELECT there, min(labels.component)
    FROM labels JOIN links ON here = labels.author JOIN recurring.labels known ON known.author = there
    WHERE labels.component < known.component
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_authors FROM labels
