-- The new term's enrollments in order.
SELECT yrq, user_id, course_id, row_number() OVER (ORDER BY yrq, user_id, course_id) AS sort_position
FROM feed_lines
WHERE loaded
GROUP BY yrq, user_id, course_id
