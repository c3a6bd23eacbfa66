-- The ten worst courses of each term.
SELECT yrq, (row_number() OVER (PARTITION BY yrq ORDER BY sum(y) / count(*) DESC, count(*) DESC, course))::int
           AS risk_rank,
       course, count(*) AS n_attempts, count(*) FILTER (y = 1) AS n_adverse, avg(y) AS adverse_rate
FROM course_attempts
WHERE y IS NOT NULL
GROUP BY yrq, course
HAVING n_attempts >= 10
QUALIFY risk_rank <= 10
