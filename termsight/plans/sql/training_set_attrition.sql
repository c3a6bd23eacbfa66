-- Enrollments left after each step.
WITH trained AS (
    SELECT yrq, user_id, course_id, count(*) AS n, max(y) AS y FROM training_set GROUP BY ALL
)
SELECT yrq, count(*) AS n_enrollments, count(parsed) AS n_parsed, count(linked) AS n_linked,
       count(n) AS n_on_transcript, count(y) AS n_labelled, coalesce(sum(n), 0)::bigint AS n_training_rows
FROM weekly_features
LEFT JOIN (SELECT DISTINCT yrq, user_id, course_id, 1 AS parsed FROM parse_enrollments) USING (yrq, user_id, course_id)
LEFT JOIN (SELECT DISTINCT yrq, user_id, course_id, 1 AS linked FROM enrollment_crosswalk)
    USING (yrq, user_id, course_id)
LEFT JOIN trained USING (yrq, user_id, course_id)
GROUP BY yrq
