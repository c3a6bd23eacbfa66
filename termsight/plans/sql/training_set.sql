-- Early features with student, course and outcome.
SELECT f.*, student_key, course, y, course_credits, course_branch, honor_course, repeat_course, writing
FROM early_features f
JOIN enrollment_crosswalk USING (yrq, user_id, course_id)
JOIN outcome_labels USING (yrq, student_key, course)
