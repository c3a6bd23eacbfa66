-- One label per student, term and course.
SELECT student_key, yrq, course, max(y) AS y FROM outcome_labels WHERE course IS NOT NULL GROUP BY ALL
