-- Courses listed more than once in a term.
SELECT student_key, yrq, course, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_adverse,
       count(*) FILTER (y = 0) AS n_not_adverse, count(*) FILTER (y IS NULL) AS n_unknown,
       count(DISTINCT y) = 2 AS contradictory
FROM outcome_labels
WHERE course IS NOT NULL
GROUP BY ALL
HAVING n_rows >= 2
