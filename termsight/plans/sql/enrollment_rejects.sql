-- The unusable rows of the enrollment export.
SELECT course_id, user_id, section_id, course_code, section_code, role, reason
FROM judged_enrollments
WHERE reason IS NOT NULL
