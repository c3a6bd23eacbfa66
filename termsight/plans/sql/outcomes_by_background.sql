-- Adverse rates by what the census and the entry record say.
WITH backgrounds AS (
    SELECT student_key, yr * 10 + qtr AS yrq, max(class_level) AS class_level,
           count(*) FILTER (stem_flag = 'Y') > 0 AS in_stem, count(n_unmet) > 0 AS had_unmet
    FROM census_snapshot
    GROUP BY ALL
)
SELECT class_level, in_stem, had_unmet, conditional, count(*) AS n_rows, count(DISTINCT student_key) AS n_students,
       count(*) FILTER (y = 1) AS n_adverse, avg(y) AS adverse_rate
FROM outcome_labels JOIN backgrounds USING (student_key, yrq) LEFT JOIN student_profile USING (student_key)
WHERE y IS NOT NULL
GROUP BY ALL
