-- Enrollments by the feeds that have them.
WITH enrollments AS (
    SELECT yrq, user_id, course_id, bool_or(feed = 'assignments') AS in_assignments,
           bool_or(feed = 'page_views') AS in_page_views, bool_or(feed = 'url_counts') AS in_url_counts
    FROM feed_keys
    WHERE yrq IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY ALL
)
SELECT yrq, in_assignments, in_page_views, in_url_counts, count(*) AS n_enrollments,
       count(DISTINCT course_id) AS n_courses, count(*) / sum(count(*)) OVER (PARTITION BY yrq) AS share
FROM enrollments
GROUP BY yrq, in_assignments, in_page_views, in_url_counts
