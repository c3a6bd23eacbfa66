-- Seats without page views.
WITH seats AS (
    SELECT DISTINCT student_key, yr * 10 + qtr AS yrq, trim(crs_curric_abbr, E' \t\r\n') || '_' || crs_number AS course
    FROM current_courses
    WHERE trim(request_status, E' \t\r\n') IS DISTINCT FROM 'D' AND course IS NOT NULL
), gaps AS (
    SELECT student_key, yrq, course,
           CASE WHEN count(user_id) = 0 THEN 'no_feed_row' WHEN max(csum_pgvw_wk03) <= 0 THEN 'no_views' END AS gap
    FROM seats LEFT JOIN new_term_features USING (student_key, yrq, course)
    GROUP BY ALL
)
SELECT *, count(*) FILTER (gap IS NULL) OVER (PARTITION BY student_key, yrq) AS n_active_courses
FROM gaps
QUALIFY gap IS NOT NULL
