-- Enrollments with their students.
SELECT DISTINCT course_id, user_id, student_key, login, yrq, course, dept_abbrev, course_no
FROM parse_enrollments JOIN resolve_identities USING (user_id)
