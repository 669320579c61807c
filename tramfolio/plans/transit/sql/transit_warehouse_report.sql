WITH stages(stage_no, stage) AS (
    VALUES (1, 'bulk'), (2, 'live'), (3, 'uploads')
),
arrivals AS (
    SELECT *, CASE WHEN scheduled < '2025-03-17' THEN 1 ELSE 2 END AS since FROM stop_events
    UNION ALL BY NAME SELECT *, 3 AS since FROM uploaded_events
),
events AS (
    SELECT stage, arrivals.*, line_name, $seconds(scheduled, actual) > 120 AS late,
           passengers_on::BIGINT + passengers_off AS activity
    FROM arrivals JOIN stages ON since <= stage_no JOIN trips USING (trip_id)
),
-- The rows of every answer, which are in order by their place and then by their item.
answers(stage, query_name, item, measure, place) AS (
    SELECT stage, 'Q1', stop_name, NULL::DOUBLE, sequence::HUGEINT
    FROM stages, line_stops WHERE line_name = 'Route 20' AND stop_name IS NOT NULL
    UNION ALL
    SELECT stage, 'Q2', trip_id, NULL, epoch_us(scheduled_departure)
    FROM stages, trips WHERE hour(scheduled_departure) IN (7, 8)
    UNION ALL
    SELECT stage, 'Q3', stop_name, count(DISTINCT line_name), -count(DISTINCT line_name)
    FROM stages, line_stops GROUP BY stage, stop_name HAVING count(DISTINCT line_name) >= 2
    UNION ALL
    SELECT stage, 'Q4', trip_id, NULL, sequence
    FROM events JOIN line_stops USING (line_name, stop_name) WHERE trip_id = 'T0001'
    UNION ALL
    SELECT stage, 'Q5', line_name, NULL, 0 FROM stages, line_stops
    GROUP BY stage, line_name HAVING list_has_all(list(stop_name), ['Meridian Interchange', 'Lantern Square'])
    UNION ALL
    SELECT stage, 'Q6', line_name, avg(activity), 0 FROM events GROUP BY stage, line_name
    UNION ALL
    SELECT stage, 'Q7', stop_name, sum(activity), -sum(activity) FROM events GROUP BY stage, stop_name
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY sum(activity) DESC, stop_name) <= 10
    UNION ALL
    SELECT stage, 'Q8', line_name, count(*), -count(*) FROM events WHERE late GROUP BY stage, line_name
    UNION ALL
    SELECT stage, 'Q9', trip_id, count(*), -count(*) FROM events WHERE late GROUP BY stage, trip_id HAVING count(*) >= 3
    UNION ALL
    SELECT stage, 'Q10', stop_name, sum(passengers_on), -sum(passengers_on) FROM events GROUP BY stage, stop_name
    QUALIFY sum(passengers_on) > avg(sum(passengers_on)) OVER (PARTITION BY stage)
),
asked AS (
    SELECT stage, 'Q' || number AS query_name, (SELECT count(*) FROM events WHERE events.stage = stages.stage) AS held
    FROM stages, range(1, 11) numbers(number)
)
SELECT stage, query_name, held AS stored_events, count(place) AS row_count,
       first(item ORDER BY place, item NULLS LAST) AS first_item,
       last(item ORDER BY place, item NULLS LAST) AS last_item,
       CASE WHEN query_name NOT IN ('Q1', 'Q2', 'Q4', 'Q5') THEN coalesce(sum(measure), 0) END AS total
FROM asked LEFT JOIN answers USING (stage, query_name)
GROUP BY stage, query_name, held
