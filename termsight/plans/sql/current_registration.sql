-- Registrations of the current term.
SELECT student_key, yr, qtr, class_level, tenth_day_credits, current_credits
FROM cohort_records
WHERE record_type = 'registration' AND yr * 10 + qtr IN (SELECT yrq FROM calendar_days WHERE current_term_ind = 'Y')
