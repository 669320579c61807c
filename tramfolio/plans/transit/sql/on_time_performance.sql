WITH daily AS (
    SELECT line_name, scheduled::DATE AS service_date, count(*) AS measured_events,
           count(*) FILTER (delay > 120) AS late_events, avg(delay) AS mean_delay
    FROM trip_events
    WHERE actual IS NOT NULL
    GROUP BY ALL
)
SELECT *, 1 - late_events / measured_events AS on_time_share,
       (
           SELECT 1 - sum(late_events) / sum(measured_events)
           FROM daily week
           WHERE week.line_name IS NOT DISTINCT FROM daily.line_name
             AND daily.service_date - week.service_date BETWEEN 0 AND 6
       ) AS on_time_share_7d
FROM daily
