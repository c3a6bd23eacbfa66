-- Each student's record before each term.
SELECT t.student_key, t.yrq, count(DISTINCT p.yrq) AS n_terms, count(p.yrq) AS n_courses,
       count(*) FILTER (y = 1) AS n_adverse, max(p.yrq) FILTER (y = 1) AS last_adverse_yrq,
       sum(numeric_grade * course_credits) FILTER (isfinite(course_credits) AND course_credits > 0)
           / sum(course_credits) FILTER (isfinite(course_credits) AND course_credits > 0 AND numeric_grade IS NOT NULL)
           AS prior_gpa
FROM (SELECT DISTINCT student_key, yrq FROM labelled_grades) t
LEFT JOIN labelled_grades p ON p.student_key = t.student_key AND p.yrq < t.yrq
GROUP BY t.student_key, t.yrq
