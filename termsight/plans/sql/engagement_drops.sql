-- Weeks far below both the enrollment's past and its class.
WITH weeks AS (
    SELECT *, (lag(views, 1) OVER in_order + lag(views, 2) OVER in_order) / 2 AS prior_mean
    FROM page_view_weeks
    WINDOW in_order AS (PARTITION BY yrq, user_id, course_id ORDER BY week)
)
SELECT yrq, user_id, course_id, week,
       (row_number() OVER (PARTITION BY yrq, user_id, course_id ORDER BY week))::int AS drop_no,
       views AS week_views, prior_mean, crs_avg_pgvw AS course_mean
FROM weeks
WHERE prior_mean >= 10 AND views < prior_mean / 4 AND views < crs_avg_pgvw / 4
