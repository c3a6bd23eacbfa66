-- Return rates by number of adverse courses.
WITH terms AS (
    SELECT student_key, yrq, (count(DISTINCT course) FILTER (y = 1))::int AS n_adverse_courses,
           yrq + CASE yrq % 10 WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 7 END AS next_term
    FROM outcome_labels
    GROUP BY student_key, yrq
)
SELECT t.yrq, t.n_adverse_courses, count(*) AS n_students, count(later.yrq) AS n_returned,
       count(later.yrq) / count(*) AS retention_rate
FROM terms t LEFT JOIN terms later ON later.student_key = t.student_key AND later.yrq = t.next_term
WHERE t.next_term <= (SELECT max(yrq) FROM terms)
GROUP BY ALL
