-- Every match of a student with an account.
SELECT student_key, user_id, login, 'login' AS match_method
FROM eligible_students JOIN eligible_accounts ON login = login_id
UNION
SELECT student_key, user_id, login, 'name' FROM eligible_students JOIN eligible_accounts USING (name)
