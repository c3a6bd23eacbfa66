-- Courses taken together.
SELECT a.course AS course_a, b.course AS course_b, count(*) AS n_pairs,
       count(*) FILTER (a.y + b.y >= 1) AS n_any_adverse, count(*) FILTER (a.y + b.y = 2) AS n_both_adverse,
       avg(a.y * b.y) AS both_rate
FROM course_attempts a JOIN course_attempts b USING (student_key, yrq)
WHERE a.course < b.course AND a.y IS NOT NULL AND b.y IS NOT NULL
GROUP BY ALL
HAVING n_pairs >= 10
