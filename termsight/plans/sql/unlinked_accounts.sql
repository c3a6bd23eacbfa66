-- Accounts with activity but no student.
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM lms_users) THEN 'unknown_account'
            WHEN user_id NOT IN (SELECT user_id FROM eligible_accounts) THEN 'ineligible'
            WHEN user_id NOT IN (SELECT user_id FROM identity_matches) THEN 'no_match'
            ELSE 'outranked' END AS reason,
       count(DISTINCT (yrq, course_id)) FILTER (yrq IS NOT NULL AND course_id IS NOT NULL) AS n_enrollments
FROM feed_keys ANTI JOIN resolve_identities USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
