-- The panel of the sites that award points, with each week's score.
SELECT *, coalesce(nullif(score / pts_possible, 'nan'), 1) AS curr_pct_score
FROM assignment_panel ANTI JOIN zero_point_courses USING (course_id)
