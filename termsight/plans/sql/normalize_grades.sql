-- Transcript courses with grades on the 0-4 scale.
SELECT * EXCLUDE (raw_grade, course, y) FROM labelled_grades
