-- Term totals with majors.
WITH majors AS (
    SELECT student_key, yr, qtr, index1, major_abbr, max(index1) OVER (PARTITION BY student_key, yr, qtr) AS highest
    FROM cohort_records
    WHERE record_type = 'major'
)
SELECT student_key, yr, qtr, resident, class_level, special_program, honors_program, tenth_day_credits, num_courses,
       enroll_status, add_to_cum, qtr_grade_points, qtr_graded_attmp, qtr_nongrd_earned, qtr_deductible,
       over_qtr_grade_pt, over_qtr_grade_at, over_qtr_nongrd, over_qtr_deduct,
       one.major_abbr, two.major_abbr AS major_abbr2, top.index1 AS n_majors
FROM cohort_records
LEFT JOIN (FROM majors WHERE index1 = 1) one USING (student_key, yr, qtr)
LEFT JOIN (FROM majors WHERE index1 = 2) two USING (student_key, yr, qtr)
LEFT JOIN (FROM majors WHERE index1 = highest) top USING (student_key, yr, qtr)
WHERE record_type = 'transcript'
