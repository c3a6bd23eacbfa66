-- Census-day figures per term and major.
SELECT qtr_key, major_key, count(DISTINCT student_key) AS n_students,
       count(DISTINCT student_key) FILTER (full_time_ind = 'Y') AS n_full_time,
       coalesce(sum(curr_qtr_credits) FILTER (isfinite(curr_qtr_credits)), 0) AS total_credits,
       avg(cum_gpa) FILTER (isfinite(cum_gpa)) AS mean_gpa
FROM (SELECT DISTINCT * FROM program_enrollment WHERE census_day_ind = 'Y')
GROUP BY qtr_key, major_key
