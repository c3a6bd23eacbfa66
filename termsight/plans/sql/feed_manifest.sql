-- The new term's files and their feeds.
SELECT file_path,
       CASE WHEN contains(file_path, 'assignments') THEN 'assignments'
            WHEN contains(file_path, 'page-views') THEN 'page_views'
            WHEN contains(file_path, 'partic-urls') THEN 'partic_urls' END AS feed,
       modified_at, strlen(file_text) AS n_bytes
FROM feed_files
WHERE file_path LIKE '%data-new-preds%csv%'
