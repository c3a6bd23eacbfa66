-- Assignment rows per day of pull.
WITH pulls AS (
    SELECT *, yrq || '/' || user_id || '/' || course_id || '/' || week || '/' || epoch_us(pulled_at) AS pull
    FROM weekly_assignments
)
SELECT make_timestamp(epoch_us(pulled_at))::date AS pull_date, count(*) AS n_rows, count(*) - count(pull) AS n_keyless,
       count(pull) - count(DISTINCT pull) AS n_repeats, count(DISTINCT course_id) AS n_courses
FROM pulls
GROUP BY ALL
