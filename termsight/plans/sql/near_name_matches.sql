-- Unlinked students and accounts whose names are at most one edit apart. levenshtein() counts bytes,
-- so the edit is found by trying every position.
WITH seekers AS (
    SELECT student_key, lower(name) AS a FROM eligible_students ANTI JOIN resolve_identities USING (student_key)
), offers AS (
    SELECT user_id, lower(name) AS b FROM eligible_accounts ANTI JOIN resolve_identities USING (user_id)
), candidates AS (
    SELECT student_key, user_id, (a <> b)::int AS distance
    FROM seekers JOIN offers ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
    WHERE list_bool_or([
        a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
        FOR i IN range(length(a) + 1)
    ])
)
SELECT student_key, first(user_id ORDER BY distance, user_id) AS user_id, min(distance) AS distance,
       count(DISTINCT user_id) AS n_candidates
FROM candidates
GROUP BY student_key
