-- An account's week across its courses.
SELECT yrq, user_id, week, count(*) AS n_courses,
       coalesce(sum(statuslate), 0) AS all_late,
       coalesce(sum(statusmissing), 0) AS all_miss,
       coalesce(sum(n_assgn), 0) AS all_assignments,
       nullif(avg(curr_pct_score), 'nan') AS all_mean_curr_score
FROM graded_panel
GROUP BY yrq, user_id, week
