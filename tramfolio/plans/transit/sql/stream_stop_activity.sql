SELECT stop_name, time_bucket(INTERVAL 15 MINUTE, actual) - to_minutes(earlier) AS window_start,
       count(*) AS event_count, sum(activity)::BIGINT AS total_activity
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM trip_events WHERE actual IS NOT NULL)
GROUP BY ALL
HAVING total_activity >= 50
