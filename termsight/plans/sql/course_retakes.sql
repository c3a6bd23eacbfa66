-- What follows an adverse attempt.
SELECT a.course, count(*) AS n_adverse, count(r.yrq) AS n_retaken, count(*) FILTER (r.y = 0) AS n_recovered,
       avg((r.yrq // 10 - a.yrq // 10) * 4 + r.yrq % 10 - a.yrq % 10) AS mean_gap_quarters
FROM course_attempts a
ASOF LEFT JOIN course_attempts r ON r.student_key = a.student_key AND r.course = a.course AND a.yrq < r.yrq
WHERE a.y = 1
GROUP BY a.course
