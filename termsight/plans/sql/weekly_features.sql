-- The three feature tables side by side.
SELECT *
FROM assignment_features
FULL JOIN page_view_features USING (yrq, user_id, course_id)
FULL JOIN url_features USING (yrq, user_id, course_id)
