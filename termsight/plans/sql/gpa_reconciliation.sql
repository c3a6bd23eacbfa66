-- The warehouse's GPA beside that of the earlier transcripts.
WITH warehouse AS (
    SELECT student_key, yrq, max(cum_gpa) FILTER (isfinite(cum_gpa)) AS warehouse_gpa
    FROM program_facts JOIN students USING (warehouse_key) JOIN calendar_days USING (date_key)
    WHERE census_day_ind = 'Y' AND yrq IS NOT NULL AND student_key IN (SELECT student_key FROM resolve_identities)
    GROUP BY ALL
), transcripts AS (
    SELECT DISTINCT * FROM term_records WHERE record_type = 'transcript' AND add_to_cum
), totals AS (
    SELECT w.*, coalesce(sum(qtr_grade_points) FILTER (isfinite(qtr_grade_points)), 0) AS points,
           sum(qtr_graded_attmp) FILTER (isfinite(qtr_graded_attmp)) AS graded
    FROM warehouse w LEFT JOIN transcripts t ON t.student_key = w.student_key AND t.yr * 10 + t.qtr < w.yrq
    GROUP BY ALL
)
SELECT student_key, yrq, warehouse_gpa, if(graded > 0, points / graded, NULL) AS transcript_gpa,
       CASE WHEN warehouse_gpa IS NULL AND transcript_gpa IS NULL THEN 'no_gpa'
            WHEN warehouse_gpa IS NULL OR transcript_gpa IS NULL THEN 'one_missing'
            WHEN abs(warehouse_gpa - transcript_gpa) < 0.0051 THEN 'agree'
            ELSE 'differ' END AS verdict
FROM totals
