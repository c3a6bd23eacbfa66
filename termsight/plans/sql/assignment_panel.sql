-- The latest pull of each enrollment's week.
SELECT yrq, user_id, course_id, week,
       if(isfinite(COLUMNS('^(pts_possible|score|n_assgn|status.*)$')),
          COLUMNS('^(pts_possible|score|n_assgn|status.*)$'), NULL) AS '\1',
       pulled_at
FROM weekly_assignments
WHERE yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL AND week IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY yrq, user_id, course_id, week ORDER BY pulled_at DESC) = 1
