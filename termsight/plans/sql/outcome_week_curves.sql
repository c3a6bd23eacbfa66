-- Weekly means by term and outcome.
WITH outcomes AS (
    SELECT yrq, user_id, course_id, max(y) AS y FROM training_set WHERE y IS NOT NULL GROUP BY ALL
)
SELECT yrq, y, week, count(*) AS n_enrollments, avg(views) AS mean_views,
       avg(curr_pct_score) FILTER (isfinite(curr_pct_score)) AS mean_score, avg(statusmissing) AS mean_missing,
       avg((views = 0)::int) AS silent_share
FROM (SELECT *, unnest(range(1, 13))::int AS week FROM outcomes)
LEFT JOIN page_view_weeks USING (yrq, user_id, course_id, week)
LEFT JOIN graded_panel USING (yrq, user_id, course_id, week)
GROUP BY ALL
