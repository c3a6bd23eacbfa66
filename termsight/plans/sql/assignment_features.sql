-- The long assignment measures spread into one column per week.
WITH measures AS (
    SELECT yrq, user_id, course_id, printf('wk%02d', week) AS label, p.curr_pct_score, csum_pct_score,
           statuslate, statusmissing, csum_late, csum_miss, all_late, all_miss, all_mean_curr_score, all_assignments
    FROM graded_panel p
    JOIN assignment_running_totals USING (yrq, user_id, course_id, week)
    JOIN student_week_load USING (yrq, user_id, week)
), spread AS (
    PIVOT measures
    ON label IN ('wk01', 'wk02', 'wk03', 'wk04', 'wk05', 'wk06', 'wk07', 'wk08', 'wk09', 'wk10', 'wk11', 'wk12')
    USING max(curr_pct_score) AS curr_pct_score, max(csum_pct_score) AS csum_pct_score,
          max(statuslate) AS late, max(statusmissing) AS missing,
          max(csum_late) AS csum_late, max(csum_miss) AS csum_miss,
          max(all_late) AS all_late, max(all_miss) AS all_miss,
          max(all_mean_curr_score) AS all_mean_curr_score, max(all_assignments) AS all_assignments
    GROUP BY yrq, user_id, course_id
)
SELECT yrq, user_id, course_id,
       COLUMNS('(wk..)_(curr_pct_score)') AS '\2_\1', COLUMNS('(wk..)_(csum_pct_score)') AS '\2_\1',
       COLUMNS('(wk..)_(late)') AS '\2_\1', COLUMNS('(wk..)_(missing)') AS '\2_\1',
       COLUMNS('(wk..)_(csum_late)') AS '\2_\1', COLUMNS('(wk..)_(csum_miss)') AS '\2_\1',
       COLUMNS('(wk..)_(all_late)') AS '\2_\1', COLUMNS('(wk..)_(all_miss)') AS '\2_\1',
       COLUMNS('(wk..)_(all_mean_curr_score)') AS '\2_\1', COLUMNS('(wk..)_(all_assignments)') AS '\2_\1',
       fin_pct
FROM spread JOIN course_summary USING (yrq, user_id, course_id)
