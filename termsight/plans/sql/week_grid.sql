-- Twelve weeks for every enrollment of the assignment feed.
WITH grid AS (
    SELECT DISTINCT yrq, user_id, course_id, unnest(range(1, 13))::int AS week
    FROM weekly_assignments
    WHERE yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL
)
SELECT yrq, user_id, course_id, week, pulled_at IS NOT NULL AS observed,
       if(pulled_at IS NULL, 0, COLUMNS('^(pts_possible|score|n_assgn|status.*)$')) AS '\1'
FROM grid LEFT JOIN assignment_panel USING (yrq, user_id, course_id, week)
