-- Each student of the master with the entry record and warehouse key, and the rows that the other tables hold of them.
WITH keyed AS (
    SELECT *, (SELECT min(warehouse_key) FROM warehouse_students w WHERE w.student_key = m.student_key) AS warehouse_key
    FROM student_master m
)
SELECT s.student_key, student_no, warehouse_key, s.* EXCLUDE (student_key, student_no, warehouse_key),
       e.student_key IS NOT NULL AS has_entry, e.* EXCLUDE (student_key),
       (SELECT count(*) FROM term_records r WHERE r.student_key = s.student_key) AS n_term_records,
       (SELECT count(*) FROM transcript_courses r WHERE r.student_key = s.student_key) AS n_courses,
       (SELECT count(*) FROM program_facts r WHERE r.warehouse_key = s.warehouse_key) AS n_facts
FROM keyed s LEFT JOIN (SELECT DISTINCT * FROM student_entries) e ON e.student_key = s.student_key
