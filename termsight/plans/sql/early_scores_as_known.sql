-- The week-3 running score from the pulls up to the end of week 4, and from all pulls.
WITH cutoffs AS (
    SELECT yrq, max(calendar_date) AS cutoff FROM calendar_days WHERE week = 4 GROUP BY yrq HAVING cutoff IS NOT NULL
), known_weeks AS (
    SELECT yrq, user_id, course_id, week,
           if(isfinite(score), score, NULL) AS earned, if(isfinite(pts_possible), pts_possible, NULL) AS points
    FROM weekly_assignments JOIN cutoffs USING (yrq)
    WHERE week <= 3 AND make_timestamp(epoch_us(pulled_at))::date <= cutoff
    QUALIFY row_number() OVER (PARTITION BY yrq, user_id, course_id, week ORDER BY pulled_at DESC) = 1
), known AS (
    SELECT yrq, user_id, course_id,
           if(count(earned + points) < count(*), 1, coalesce(nullif(sum(earned) / sum(points), 'nan'), 1))
               AS known_score
    FROM known_weeks
    GROUP BY yrq, user_id, course_id
    HAVING max(week) = 3
)
SELECT yrq, user_id, course_id, known_score, csum_pct_score AS final_score,
       known_score IS DISTINCT FROM csum_pct_score AS revised
FROM assignment_running_totals JOIN cutoffs USING (yrq) LEFT JOIN known USING (yrq, user_id, course_id)
WHERE week = 3
