-- The cohort's term records.
SELECT * FROM term_records SEMI JOIN resolve_identities USING (student_key)
