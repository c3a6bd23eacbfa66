-- The cohort's census rows of every snapshot, with program, STEM flag and unmet requests.
WITH programs AS (
    SELECT * FROM term_records WHERE record_type = 'census_program' AND index1 <= 1
), flags AS (
    SELECT * FROM program_codes QUALIFY row_number() OVER (PARTITION BY cip_code ORDER BY academic_year DESC) = 1
), unmet AS (
    SELECT student_key, yr, qtr, count(*) AS n_unmet FROM term_records WHERE record_type = 'unmet_request' GROUP BY ALL
)
SELECT c.proc_ind, c.yr, c.qtr, c.student_no, c.student_key, c.honors_program, c.resident, c.class_level,
       c.current_credits, c.special_program,
       p.branch, p.college, p.major_abbr, p.pathway, p.deg_level, p.deg_type, p.cip_code, stem_flag, n_unmet
FROM cohort_records c
LEFT JOIN programs p ON p.yr = c.yr AND p.qtr = c.qtr AND p.student_no = c.student_no AND p.proc_ind = c.proc_ind
LEFT JOIN flags ON flags.cip_code = p.cip_code
LEFT JOIN unmet u ON u.student_key = c.student_key AND u.yr = c.yr AND u.qtr = c.qtr
WHERE c.record_type = 'census' AND c.yr >= (SELECT min(yrq) // 10 FROM weekly_page_views)
