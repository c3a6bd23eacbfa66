-- The cohort's warehouse facts with their day.
SELECT qtr_key, fiscal_yr, qtr, census_day_ind, begin_ind, last_instruction_ind, warehouse_key, student_key,
       f.* EXCLUDE (warehouse_key, date_key)
FROM program_facts f JOIN students USING (warehouse_key) JOIN calendar_days USING (date_key)
WHERE student_key IN (SELECT student_key FROM resolve_identities)
