-- Differences between the first day and census day.
WITH entries AS (
    SELECT proc_ind, student_key, yr, qtr,
           max(current_credits) FILTER (isfinite(current_credits)) AS credits, min(major_abbr) AS major
    FROM all_snapshots
    GROUP BY ALL
)
SELECT student_key, yr, qtr, f.credits AS first_credits, c.credits AS census_credits,
       f.major AS first_major, c.major AS census_major,
       CASE WHEN c.proc_ind IS NULL THEN 'left'
            WHEN f.proc_ind IS NULL THEN 'joined'
            WHEN f.major IS DISTINCT FROM c.major THEN 'major_changed'
            WHEN f.credits IS DISTINCT FROM c.credits THEN 'credits_changed' END AS change_type
FROM (FROM entries WHERE proc_ind = 1) f FULL JOIN (FROM entries WHERE proc_ind = 2) c USING (student_key, yr, qtr)
WHERE change_type IS NOT NULL
