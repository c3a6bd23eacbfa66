-- The cohort's transcript courses, cleaned, graded and labelled.
WITH graded AS (
    SELECT * REPLACE (
               trim(dept_abbrev, E' \t\r\n') AS dept_abbrev, trim(section_id, E' \t\r\n') AS section_id,
               trim(grade, E' \t\r\n') AS grade,
               try_cast(regexp_extract(trim(duplicate_indic, E' \t\r\n'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS double)
                   AS duplicate_indic,
               deductible::int AS deductible, honor_course::int AS honor_course, incomplete::int AS incomplete,
               repeat_course::int AS repeat_course, writing::int AS writing
           ),
           tran_yr * 10 + tran_qtr AS yrq,
           CASE grade
               WHEN 'A' THEN 4.0 WHEN 'A-' THEN 3.8 WHEN 'B+' THEN 3.4 WHEN 'B' THEN 3.1 WHEN 'B-' THEN 2.8
               WHEN 'C+' THEN 2.4 WHEN 'C' THEN 2.1 WHEN 'C-' THEN 1.8 WHEN 'D+' THEN 1.4 WHEN 'D' THEN 1.1
               WHEN 'D-' THEN 0.8 WHEN 'E' THEN 0 WHEN 'F' THEN 0
               ELSE try_cast(regexp_extract(trim(grade, E' \t\r\n'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) / 10
           END AS numeric_grade,
           grade AS raw_grade
    FROM course_transcript
)
SELECT *, dept_abbrev || '_' || course_number AS course,
       CASE WHEN numeric_grade <= 2.5 OR incomplete = 1
                 OR grade IN ('I', 'W', '*W', 'W3', 'W4', 'W5', 'W6', 'W7', 'HW', 'NC', 'NS', 'LP') THEN 1
            WHEN numeric_grade > 2.5 AND incomplete = 0 THEN 0 END AS y
FROM graded
