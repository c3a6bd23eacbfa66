-- The cohort as it would be if the new term's accounts also occurred in a historical feed.
WITH widened AS (FROM weekly_url_counts UNION ALL BY NAME SELECT user_id FROM enrollment_keys),
     refreshed AS (WITH weekly_url_counts AS (FROM widened) SELECT * FROM (${cohort_with_counts}))
SELECT student_key, r.user_id, r.login, r.match_method, s.user_id AS previous_user_id,
       CASE WHEN s.user_id IS NULL THEN 'added' WHEN s.user_id <> r.user_id THEN 'moved' ELSE 'kept' END AS change_type,
       n_registrations, n_current_courses, n_transcript_courses
FROM refreshed r LEFT JOIN resolve_identities s USING (student_key)
