-- The usable rows of the enrollment export.
SELECT course_id, user_id, yrq, term_id, course, dept_abbrev, course_no, section_1, section2
FROM judged_enrollments
WHERE reason IS NULL
