-- Each student's best match: by login before by name, then the lowest account.
SELECT * FROM identity_matches
QUALIFY row_number() OVER (PARTITION BY student_key ORDER BY match_method, user_id) = 1
