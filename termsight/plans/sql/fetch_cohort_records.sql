-- The cohort as the student master gives it, with the rows that belong to each student.
WITH linked AS (WITH students AS (FROM student_master) SELECT * FROM (${resolve_identities})),
     census AS (SELECT DISTINCT student_key, yr, qtr, proc_ind, student_no
                FROM term_records WHERE record_type = 'census'),
     programs AS (SELECT * EXCLUDE (student_key) FROM term_records WHERE record_type = 'census_program')
SELECT student_key, user_id,
       (SELECT count(*) FROM student_entries r WHERE r.student_key = s.student_key) AS n_entries,
       (SELECT count(*) FROM warehouse_students r WHERE r.student_key = s.student_key) AS n_warehouse_keys,
       (SELECT count(*) FROM transcript_courses r WHERE r.student_key = s.student_key) AS n_courses,
       (SELECT count(*) FROM program_facts JOIN warehouse_students r USING (warehouse_key)
        WHERE r.student_key = s.student_key) AS n_facts,
       (SELECT count(*) FROM programs JOIN census r USING (yr, qtr, proc_ind, student_no)
        WHERE r.student_key = s.student_key) AS n_programs,
       (SELECT count(*) FROM term_records r
        WHERE r.student_key = s.student_key AND record_type <> 'census_program') AS n_term_records
FROM linked s
