-- The exact counts that approx_active_users estimates.
SELECT CASE grouping(yrq, week) WHEN 0 THEN 'week' WHEN 1 THEN 'term' ELSE 'all' END AS grain, yrq, week,
       count(DISTINCT user_id) AS n_users, count(DISTINCT course_id) AS n_courses
FROM (
    SELECT *, regexp_extract(name, '\d+$')::int AS week
    FROM (FROM weekly_page_views UNION ALL BY NAME FROM weekly_url_counts) UNPIVOT (n FOR name IN (COLUMNS('_week_')))
    WHERE yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(n) AND n > 0
)
GROUP BY ROLLUP (yrq, week)
