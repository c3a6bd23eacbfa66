-- Page views per site and week.
SELECT yrq, course_id, week, count(*) AS n_enrollments, count(*) FILTER (views > 0) AS n_active,
       sum(views) AS total_views, avg(views) AS crs_avg_pgvw
FROM page_view_weeks
GROUP BY ALL
