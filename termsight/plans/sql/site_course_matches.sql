-- For each course site, the class of its term with the most similar roster.
WITH sites AS (
    SELECT *, count(*) OVER (PARTITION BY yrq, course_id) AS n_site
    FROM (SELECT DISTINCT yrq, course_id, student_key FROM feed_keys JOIN resolve_identities USING (user_id))
    WHERE course_id IS NOT NULL
), classes AS (
    SELECT *, count(*) OVER (PARTITION BY yrq, course) AS n_class
    FROM (SELECT DISTINCT yrq, course, student_key FROM outcome_labels WHERE course IS NOT NULL)
), best AS (
    SELECT yrq, course_id, course, n_site, n_class, count(*) AS n_shared,
           n_shared / (n_site + n_class - n_shared) AS overlap
    FROM sites JOIN classes USING (yrq, student_key)
    GROUP BY yrq, course_id, course, n_site, n_class
    QUALIFY row_number() OVER (PARTITION BY yrq, course_id ORDER BY overlap DESC, course) = 1
), coded AS (
    SELECT yrq, course_id, list(DISTINCT course) AS courses FROM parse_enrollments GROUP BY ALL
)
SELECT best.*, if(courses IS NULL, 'unparsed', if(list_contains(courses, course), 'agrees', 'differs')) AS code_status
FROM best LEFT JOIN coded USING (yrq, course_id)
