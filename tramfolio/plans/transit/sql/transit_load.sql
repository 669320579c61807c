WITH stages(table_name, all_rows, valid, firsts, kept) AS (
    VALUES
        ('lines', (SELECT count(*) FROM raw_lines), (SELECT count(*) FROM valid_lines),
         (SELECT count(*) FROM lines), (SELECT count(*) FROM lines)),
        ('stops', (SELECT count(*) FROM raw_stops), (SELECT count(*) FROM valid_stops),
         (SELECT count(*) FROM stops), (SELECT count(*) FROM stops)),
        ('line_stops', (SELECT count(*) FROM raw_line_stops), (SELECT count(*) FROM valid_line_stops),
         (SELECT count(*) FROM first_line_stops), (SELECT count(*) FROM line_stops)),
        ('trips', (SELECT count(*) FROM raw_trips), (SELECT count(*) FROM valid_trips),
         (SELECT count(*) FROM first_trips), (SELECT count(*) FROM trips)),
        ('stop_events', (SELECT count(*) FROM raw_stop_events), (SELECT count(*) FROM valid_stop_events),
         (SELECT count(*) FROM first_stop_events), (SELECT count(*) FROM stop_events))
)
SELECT coalesce(table_name, 'total') AS table_name,
       sum(all_rows)::BIGINT AS rows_read,
       sum(all_rows - valid)::BIGINT AS rows_invalid,
       sum(valid - firsts)::BIGINT AS rows_duplicate,
       sum(firsts - kept)::BIGINT AS rows_orphan,
       sum(kept)::BIGINT AS rows_kept
FROM stages
GROUP BY ROLLUP (table_name)
