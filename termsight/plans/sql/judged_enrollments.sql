-- Every row of the enrollment export, with its parsed code and any reason to drop it.
WITH tokens AS (
    SELECT *, regexp_split_to_array(section_code, '[-,./]') AS part,
           list_position(['winter', 'spring', 'summer', 'autumn'], part[2]) AS quarter,
           if(regexp_full_match(part[1], '[0-9]{4}'), part[1]::int * 10 + quarter, NULL) AS yrq
    FROM lms_enrollments
)
SELECT *, part[1] || '-' || part[2] AS term_id,
       coalesce(part[3], '') AS dept_abbrev, coalesce(part[4], '') AS course_no,
       dept_abbrev || '_' || course_no AS course,
       coalesce(regexp_split_to_array(course_code, '[-,./]')[5], '') AS section_1, coalesce(part[5], '') AS section2,
       CASE WHEN course_id IS NULL OR user_id IS NULL OR section_id IS NULL
                 OR course_code IS NULL OR section_code IS NULL THEN 'missing_value'
            WHEN NOT EXISTS (FROM feed_keys k WHERE k.course_id = tokens.course_id) THEN 'course_not_in_scope'
            WHEN starts_with(section_code, 'course') THEN 'placeholder_code'
            WHEN yrq IS NULL THEN 'unreadable_term'
            WHEN (yrq BETWEEN (SELECT min(yrq) FROM weekly_page_views) AND (SELECT max(yrq) FROM weekly_page_views))
                 IS NOT TRUE THEN 'term_not_in_scope'
       END AS reason
FROM tokens
