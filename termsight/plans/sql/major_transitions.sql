-- Changes of first major between successive transcript terms.
WITH majors AS (
    SELECT student_key, yr, qtr, min(nullif(trim(major_abbr, E' \t\r\n'), '')) AS from_major
    FROM term_transcript
    GROUP BY ALL
    HAVING from_major IS NOT NULL
), moves AS (
    SELECT *, lead(from_major) OVER (PARTITION BY student_key ORDER BY yr, qtr) AS to_major,
           EXISTS (FROM outcome_labels o WHERE o.student_key = majors.student_key AND yrq = yr * 10 + qtr AND y = 1)
               AS after_adverse
    FROM majors
)
SELECT from_major, to_major, count(*) AS n_moves, count(DISTINCT student_key) AS n_students,
       count(*) FILTER (after_adverse) AS n_after_adverse
FROM moves
WHERE from_major <> to_major
GROUP BY ALL
