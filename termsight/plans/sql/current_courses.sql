-- Course registrations of the current term.
SELECT student_key, yr, qtr, index1, sln, credits, grading_system, course_branch, honor_course, dup_enroll,
       repeat_ind, writing_ind, crs_curric_abbr, crs_number, crs_section_id, request_status, crs_fee_amt
FROM cohort_records
WHERE record_type = 'registration_course'
  AND yr * 10 + qtr IN (SELECT yrq FROM calendar_days WHERE current_term_ind = 'Y')
