-- The key of every feed row.
SELECT 'assignments' AS feed, yrq, user_id, course_id FROM weekly_assignments
UNION ALL SELECT 'page_views', yrq, user_id, course_id FROM weekly_page_views
UNION ALL SELECT 'url_counts', yrq, user_id, course_id FROM weekly_url_counts
