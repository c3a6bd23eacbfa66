-- The new term's URL counts in the shape of the historical feed.
PIVOT (SELECT *, category || '_week_' || week AS name FROM ingest_count_files WHERE feed = 'partic_urls')
ON name IN (
    'files_week_1', 'files_week_2', 'files_week_3', 'files_week_4', 'files_week_5', 'files_week_6',
    'files_week_7', 'files_week_8', 'files_week_9', 'files_week_10', 'files_week_11', 'files_week_12',
    'quiz_week_1', 'quiz_week_2', 'quiz_week_3', 'quiz_week_4', 'quiz_week_5', 'quiz_week_6',
    'quiz_week_7', 'quiz_week_8', 'quiz_week_9', 'quiz_week_10', 'quiz_week_11', 'quiz_week_12'
)
USING max(hits)
GROUP BY yrq, user_id, course_id
