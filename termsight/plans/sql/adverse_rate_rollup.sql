-- Adverse rates with subtotals.
SELECT CASE grouping(yrq, dept_abbrev, course_number)
           WHEN 0 THEN 'course' WHEN 1 THEN 'department' WHEN 3 THEN 'term' ELSE 'all' END AS grain,
       yrq, dept_abbrev, course_number, count(*) AS n_rows, count(y) AS n_labelled,
       count(*) FILTER (y = 1) AS n_adverse, count(DISTINCT student_key) AS n_students, avg(y) AS adverse_rate
FROM labelled_grades
WHERE course IS NOT NULL
GROUP BY ROLLUP (yrq, dept_abbrev, course_number)
HAVING n_rows > 0
