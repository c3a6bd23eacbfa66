-- Labels by raw grade.
SELECT raw_grade, numeric_grade, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_adverse,
       count(*) FILTER (y = 0) AS n_not_adverse, count(*) FILTER (y IS NULL) AS n_unknown,
       count(DISTINCT student_key) AS n_students
FROM labelled_grades
GROUP BY ALL
