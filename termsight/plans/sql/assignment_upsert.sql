-- The history with the new files merged in.
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_week = 1 THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM (SELECT *, false AS is_new FROM assignment_panel UNION ALL SELECT *, true FROM ingest_assignment_files)
WINDOW same_week AS (PARTITION BY yrq, user_id, course_id, week)
QUALIFY row_number() OVER (same_week ORDER BY pulled_at DESC, is_new) = 1
