-- Students reachable from each other through shared accounts.
WITH RECURSIVE reach(student_key, other) AS (
    SELECT student_key, student_key FROM identity_matches
    UNION
    SELECT reach.student_key, b.student_key
    FROM reach JOIN identity_matches a ON a.student_key = reach.other JOIN identity_matches b USING (user_id)
), clusters AS (
    SELECT student_key, min(other) AS cluster_id FROM reach GROUP BY student_key
), sizes AS (
    SELECT cluster_id, count(DISTINCT student_key) AS n_students, count(DISTINCT user_id) AS n_accounts
    FROM clusters JOIN identity_matches USING (student_key)
    GROUP BY cluster_id
)
SELECT student_key, cluster_id, n_students, n_accounts FROM clusters JOIN sizes USING (cluster_id)
