-- The records of uploaded CSV files, found field by field: each field comes with the delimiter that ends it.
upload_fields AS (
    SELECT file_no, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM (
        SELECT file_no, regexp_extract_all(content || chr(10), '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS fields
        FROM event_files
    )
),
upload_lines AS (
    SELECT file_no, line_no, list(regexp_replace(field, '(,|\r?\n)$', '') ORDER BY field_no) AS fields
    FROM (
        SELECT *, count(*) FILTER (suffix(field, chr(10))) OVER earlier AS line_no
        FROM upload_fields
        WINDOW earlier AS (PARTITION BY file_no ORDER BY field_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY ALL
),
upload_rows AS (
    SELECT file_no,
           (row_number() OVER (PARTITION BY file_no ORDER BY line_no) - 1)::INTEGER AS record_no,
           [nullif(CASE WHEN prefix(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN fields] AS cells
    FROM upload_lines
    WHERE fields <> ['']
),
upload_headers AS (
    SELECT file_no, list_reverse(cells) AS backwards, len(cells) + 1 AS past_end
    FROM upload_rows
    WHERE record_no = 0
      AND list_has_all(cells, ['trip_id', 'stop_name', 'scheduled', 'actual', 'passengers_on', 'passengers_off'])
),
uploaded_records AS (
    SELECT file_no, record_no,
           cells[past_end - list_position(backwards, 'trip_id')] AS trip_id,
           cells[past_end - list_position(backwards, 'stop_name')] AS stop_name,
           cells[past_end - list_position(backwards, 'scheduled')] AS scheduled,
           cells[past_end - list_position(backwards, 'actual')] AS actual,
           cells[past_end - list_position(backwards, 'passengers_on')] AS passengers_on,
           cells[past_end - list_position(backwards, 'passengers_off')] AS passengers_off
    FROM upload_rows JOIN upload_headers USING (file_no)
    WHERE record_no > 0
),
clean_uploads AS (
    SELECT file_no, record_no,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (file_no, record_no)), $padding(), '', 'g'), '')
    FROM uploaded_records
),
valid_uploads AS (
    SELECT trip_id, stop_name, $timestamp(scheduled) AS scheduled, $timestamp(actual) AS actual,
           $integer(passengers_on) AS passengers_on, $integer(passengers_off) AS passengers_off, file_no, record_no
    FROM clean_uploads
    WHERE $timestamp(scheduled) IS NOT NULL
      AND (actual IS NULL OR $timestamp(actual) IS NOT NULL)
      AND $integer(passengers_on) IS NOT NULL
      AND $integer(passengers_off) IS NOT NULL
),
uploaded_events AS (
    SELECT DISTINCT ON (trip_id, stop_name, scheduled) *
    FROM valid_uploads
    SEMI JOIN trips USING (trip_id)
    SEMI JOIN stops USING (stop_name)
    ANTI JOIN stop_events USING (trip_id, stop_name, scheduled)
    ORDER BY file_no, record_no
)
