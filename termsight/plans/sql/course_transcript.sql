-- The cohort's transcript courses.
SELECT * FROM transcript_courses SEMI JOIN resolve_identities USING (student_key)
