-- Page views with one row per enrollment and week.
WITH cells AS (
    SELECT yrq, user_id, course_id, replace(name, 'views_week_', '')::int AS week,
           coalesce(max(n) FILTER (isfinite(n)), 0) AS views
    FROM weekly_page_views UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS('views_week_')))
    WHERE yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(views) OVER (PARTITION BY yrq, user_id, course_id ORDER BY week) AS csum_pgvw,
       avg(views) OVER (PARTITION BY yrq, course_id, week) AS crs_avg_pgvw,
       avg(views) OVER (PARTITION BY yrq, user_id, week) AS usr_avg_pgvw
FROM cells
