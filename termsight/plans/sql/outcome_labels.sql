-- The label and attributes of each transcript course.
SELECT y, student_key, course, yrq, course_credits, course_branch, honor_course, repeat_course, writing
FROM labelled_grades
