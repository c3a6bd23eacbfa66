-- Delays from the end of a week to its first pull.
WITH week_ends AS (
    SELECT yrq, week, max(calendar_date) AS week_end FROM calendar_days GROUP BY ALL HAVING week_end IS NOT NULL
), arrivals AS (
    SELECT yrq, week, user_id, course_id, count(DISTINCT pulled_at) AS n_pulls,
           min(make_timestamp(epoch_us(pulled_at))::date - week_end) AS delay
    FROM weekly_assignments JOIN week_ends USING (yrq, week)
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY ALL
)
SELECT yrq, week, count(*) AS n_keys, count(*) FILTER (delay > 7) AS n_late,
       count(*) FILTER (n_pulls > 1) AS n_restated, avg(delay) AS mean_delay_days, max(delay)::int AS max_delay_days
FROM arrivals
GROUP BY ALL
