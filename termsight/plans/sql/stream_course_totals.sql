-- Totals of each enrollment's current weeks.
SELECT yrq, user_id, course_id, count(*) AS n_weeks, coalesce(sum(pts_possible), 0) AS total_pts,
       coalesce(sum(score), 0) AS total_score, coalesce(sum(statusmissing), 0) AS total_missing,
       if(total_pts > 0, least(total_score / total_pts, 1), NULL) AS pct_score, max(pulled_at) AS last_pulled_at
FROM assignment_panel
GROUP BY yrq, user_id, course_id
