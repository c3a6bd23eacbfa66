-- Linked enrollments with three or more missing assignments in weeks 1 to 3.
WITH weeks AS (
    SELECT *, sum(statusmissing) OVER (PARTITION BY yrq, user_id, course_id ORDER BY week) AS so_far
    FROM assignment_panel
    WHERE week BETWEEN 1 AND 3
)
SELECT yrq, user_id, course_id, student_key, min(week) FILTER (so_far >= 3) AS alert_week,
       sum(statusmissing) AS n_missing
FROM weeks JOIN resolve_identities USING (user_id)
GROUP BY ALL
HAVING n_missing >= 3
