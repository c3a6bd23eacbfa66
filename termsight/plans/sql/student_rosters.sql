-- Students per site, and how many of them have activity there.
SELECT yrq, course_id, course, count(DISTINCT user_id) AS n_students, count(DISTINCT section_id) AS n_sections,
       count(DISTINCT user_id) FILTER (feed IS NOT NULL) AS n_active, n_active / n_students AS active_share
FROM judged_enrollments LEFT JOIN feed_keys USING (yrq, user_id, course_id)
WHERE reason IS NULL AND role = 'student'
GROUP BY yrq, course_id, course
