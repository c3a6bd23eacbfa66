-- Each enrollment's activity over all of the new term's files.
SELECT yrq, user_id, course_id, count(pulled_at) AS n_weeks, coalesce(sum(score), 0) AS total_score,
       coalesce(sum(statusmissing), 0) AS total_missing,
       coalesce(sum(hits) FILTER (feed = 'page_views'), 0) AS total_views,
       coalesce(sum(hits) FILTER (feed = 'partic_urls'), 0) AS total_url_hits, max(modified_at) AS last_modified
FROM (
    SELECT yrq, user_id, course_id, modified_at FROM feed_lines WHERE loaded
    UNION ALL BY NAME SELECT * FROM ingest_assignment_files
    UNION ALL BY NAME SELECT * FROM ingest_count_files
)
GROUP BY ALL
