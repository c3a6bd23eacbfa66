-- The greatest value of each count cell over all files.
WITH cells AS (
    SELECT *, unnest(list_distinct(names)) AS name FROM feed_lines WHERE loaded AND feed <> 'assignments'
)
SELECT feed, yrq, user_id, course_id, regexp_extract(name, '(.+)_week_', 1) AS category,
       regexp_extract(name, '\d+$')::int AS week,
       max(try_cast(regexp_extract(fields[list_position(names, name)], '^-?(\d+\.?\d*|\.\d+)$') AS double)) AS hits
FROM cells
WHERE regexp_full_match(name, '.+_week_([1-9]|1[0-2])')
GROUP BY feed, yrq, user_id, course_id, name
