-- Each data line of the feed files with its header, fields and key, and whether it is loaded.
WITH file_lines AS (
    SELECT file_path, feed, m.modified_at,
           [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
    FROM feed_manifest m JOIN feed_files USING (file_path)
    WHERE feed IS NOT NULL
), split AS (
    SELECT file_path, feed, modified_at, line_no,
           if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
              [trim(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ' ')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
              NULL) AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM file_lines)
)
SELECT l.*, h.fields AS names,
       try_cast(regexp_extract(l.fields[list_position(names, 'yrq')], '^\d+$') AS int) AS yrq,
       try_cast(regexp_extract(l.fields[list_position(names, 'user_id')], '^\d+$') AS bigint) AS user_id,
       try_cast(regexp_extract(l.fields[list_position(names, 'course_id')], '^\d+$') AS bigint) AS course_id,
       try_cast(regexp_extract(l.fields[list_position(names, 'week')], '^\d+$') AS int) AS week,
       (len(l.fields) = len(names) AND yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL
           AND (week IS NOT NULL OR l.feed <> 'assignments')) IS TRUE AS loaded
FROM split l JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
WHERE l.line_no > 1
