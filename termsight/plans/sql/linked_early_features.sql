-- Early features with student and course, but no outcome.
SELECT DISTINCT f.*, student_key, course FROM early_features f JOIN enrollment_crosswalk USING (yrq, user_id, course_id)
