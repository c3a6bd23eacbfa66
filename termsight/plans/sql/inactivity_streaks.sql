-- Runs of silent weeks.
WITH silent AS (
    SELECT *, week - row_number() OVER (PARTITION BY yrq, user_id, course_id ORDER BY week) AS run
    FROM page_view_weeks
    WHERE views <= 0
)
SELECT yrq, user_id, course_id, min(week) AS first_week, max(week) AS last_week, count(*)::int AS n_weeks,
       CASE WHEN n_weeks = 12 THEN 'never_active' WHEN first_week = 1 THEN 'late_start'
            WHEN last_week = 12 THEN 'vanished' ELSE 'returned' END AS streak_type
FROM silent
GROUP BY yrq, user_id, course_id, run
HAVING n_weeks >= 2
