-- Each linked student's number of rows in three extracts.
SELECT *,
       (SELECT count(*) FROM current_registration r WHERE r.student_key = c.student_key) AS n_registrations,
       (SELECT count(*) FROM current_courses r WHERE r.student_key = c.student_key) AS n_current_courses,
       (SELECT count(*) FROM course_transcript r WHERE r.student_key = c.student_key) AS n_transcript_courses
FROM resolve_identities c
