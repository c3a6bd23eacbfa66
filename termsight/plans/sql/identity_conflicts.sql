-- Students who share an account.
SELECT student_key, user_id, match_method,
       count(*) OVER (PARTITION BY user_id) AS n_students,
       count(*) FILTER (match_method = 'login') OVER (PARTITION BY user_id) AS n_by_login,
       CASE WHEN match_method = 'login' AND n_by_login = 1 THEN 'owner'
            WHEN match_method = 'name' AND n_by_login >= 1 THEN 'namesake'
            ELSE 'ambiguous' END AS verdict
FROM resolve_identities
QUALIFY n_students >= 2
