-- Course sites without any points.
SELECT course_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(yrq) AS first_yrq, max(yrq) AS last_yrq, coalesce(sum(score), 0) AS total_score
FROM assignment_panel
GROUP BY course_id
HAVING coalesce(sum(pts_possible), 0) = 0
