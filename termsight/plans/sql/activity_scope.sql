-- Accounts and sites of all feeds, and the term range of the page views.
SELECT * FROM (
    SELECT 'user' AS member_type, user_id AS member_id FROM feed_keys
    UNION SELECT 'course', course_id FROM feed_keys
    UNION SELECT 'first_term', min(yrq) FROM weekly_page_views
    UNION SELECT 'last_term', max(yrq) FROM weekly_page_views
)
WHERE member_id IS NOT NULL
