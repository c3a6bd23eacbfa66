-- Test scores and entry records.
SELECT student_key, student_no, login, COLUMNS('^s1_high_'), entry.*
FROM students SEMI JOIN resolve_identities USING (student_key)
WHERE entry IS NOT NULL AND last_yr_enrolled >= (SELECT min(yrq) // 10 FROM weekly_page_views)
