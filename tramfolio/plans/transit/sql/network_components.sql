WITH RECURSIVE links AS (
    SELECT DISTINCT a.stop_name AS here, b.stop_name AS there FROM line_stops a JOIN line_stops b USING (line_name)
),
labels(stop_name, component) USING KEY (stop_name) AS (
    SELECT stop_name, stop_name FROM stops
    UNION ALL
    SELECT there, min(labels.component)
    FROM labels JOIN links ON here = labels.stop_name JOIN recurring.labels known ON known.stop_name = there
    WHERE labels.component < known.component
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_stops FROM labels
