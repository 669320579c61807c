WITH totals AS (
    SELECT line_name, stop_name, sum(activity)::BIGINT AS total_activity
    FROM trip_events
    WHERE line_name IS NOT NULL
    GROUP BY ALL
)
SELECT line_name,
       (row_number() OVER (PARTITION BY line_name ORDER BY total_activity DESC, stop_name))::INTEGER AS stop_rank,
       stop_name, total_activity,
       total_activity / nullif(sum(total_activity) OVER (PARTITION BY line_name), 0) AS line_share
FROM totals
QUALIFY stop_rank <= 3
