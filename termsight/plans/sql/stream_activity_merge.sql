-- Early page views and URL visits side by side.
WITH page_views AS (
    SELECT yrq, user_id, course_id, csum_pgvw AS early_views FROM page_view_weeks WHERE week = 3
), urls AS (
    SELECT yrq, user_id, course_id, list_sum([0, files_wk01, files_wk02, files_wk03]) AS early_files,
           list_sum([0, quiz_wk01, quiz_wk02, quiz_wk03]) AS early_quiz
    FROM url_features
)
SELECT yrq, user_id, course_id, early_views IS NOT NULL AS in_page_views, early_files IS NOT NULL AS in_url_counts,
       early_views, early_files, early_quiz
FROM page_views FULL JOIN urls USING (yrq, user_id, course_id)
