-- Each week from its latest file, with numbers read leniently.
WITH latest AS (
    SELECT *,
           [try_cast(regexp_extract(replace(f, ',', ''), '-?(\d+\.?\d*|\.\d+)') AS double)
            FOR f IN fields] AS numbers
    FROM feed_lines
    WHERE loaded AND feed = 'assignments'
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY yrq, user_id, course_id, week)
)
SELECT yrq, user_id, course_id, week,
       max(numbers[list_position(names, 'pts_possible')]) AS pts_possible,
       max(numbers[list_position(names, 'score')]) AS score,
       max(numbers[list_position(names, 'n_assgn')]) AS n_assgn,
       max(numbers[list_position(names, 'statusfloating')]) AS statusfloating,
       max(numbers[list_position(names, 'statuslate')]) AS statuslate,
       max(numbers[list_position(names, 'statusmissing')]) AS statusmissing,
       max(numbers[list_position(names, 'statuson_time')]) AS statuson_time,
       modified_at AS pulled_at
FROM latest
GROUP BY ALL
