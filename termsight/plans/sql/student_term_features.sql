-- What is known of each student early in a term, and how the term ended.
WITH terms AS (
    SELECT student_key, yr * 10 + qtr AS yrq, max(class_level) AS class_level,
           max(current_credits) FILTER (isfinite(current_credits)) AS current_credits, max(n_unmet) AS n_unmet,
           coalesce(bool_or(stem_flag = 'Y'), false) AS in_stem
    FROM census_snapshot
    GROUP BY ALL
), earlier AS (
    SELECT t.student_key, t.yrq, count(*) FILTER (y = 1) AS prior_adverse,
           sum(numeric_grade * course_credits) FILTER (isfinite(course_credits) AND course_credits > 0)
           / sum(course_credits) FILTER (isfinite(course_credits) AND course_credits > 0 AND numeric_grade IS NOT NULL)
           AS prior_gpa
    FROM terms t LEFT JOIN labelled_grades p ON p.student_key = t.student_key AND p.yrq < t.yrq
    GROUP BY ALL
), missed AS (
    SELECT yrq, user_id, course_id, sum(statusmissing) AS n
    FROM assignment_panel
    WHERE week BETWEEN 1 AND 3
    GROUP BY ALL
), sites AS (
    SELECT student_key, yrq, count(*) AS n_sites, sum(csum_pgvw_wk03) AS early_views, sum(n) AS early_missing
    FROM (SELECT DISTINCT student_key, yrq, user_id, course_id FROM enrollment_crosswalk)
    LEFT JOIN page_view_features USING (yrq, user_id, course_id)
    LEFT JOIN missed USING (yrq, user_id, course_id)
    GROUP BY ALL
)
SELECT terms.*, conditional, hs_math_level, prior_gpa, prior_adverse, coalesce(n_sites, 0) AS n_sites, early_views,
       early_missing, y
FROM terms
LEFT JOIN student_profile USING (student_key)
LEFT JOIN earlier USING (student_key, yrq)
LEFT JOIN sites USING (student_key, yrq)
LEFT JOIN (SELECT student_key, yrq, max(y) AS y FROM outcome_labels GROUP BY ALL) USING (student_key, yrq)
