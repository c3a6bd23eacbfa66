-- Rows and students of each extract.
SELECT 'term_calendar' AS extract_name, count(*) AS n_rows, NULL::bigint AS n_students FROM term_calendar
UNION ALL SELECT 'census_snapshot', count(*), count(DISTINCT student_key) FROM census_snapshot
UNION ALL SELECT 'student_profile', count(*), count(DISTINCT student_key) FROM student_profile
UNION ALL SELECT 'current_registration', count(*), count(DISTINCT student_key) FROM current_registration
UNION ALL SELECT 'current_courses', count(*), count(DISTINCT student_key) FROM current_courses
UNION ALL SELECT 'term_transcript', count(*), count(DISTINCT student_key) FROM term_transcript
UNION ALL SELECT 'course_transcript', count(*), count(DISTINCT student_key) FROM course_transcript
UNION ALL SELECT 'program_enrollment', count(*), count(DISTINCT student_key) FROM program_enrollment
