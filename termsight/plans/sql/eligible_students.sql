-- Students who may be linked.
SELECT student_key, replace(login, ' ', '') AS login, nullif(replace(student_name, ' ', ''), '') AS name
FROM students
WHERE last_yr_enrolled >= 2006
