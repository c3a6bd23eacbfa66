-- Loaded and rejected lines per file.
SELECT file_path, feed, count(*) FILTER (loaded) AS n_loaded, count(*) FILTER (NOT loaded) AS n_rejected
FROM feed_manifest LEFT JOIN feed_lines USING (file_path, feed)
WHERE feed IS NOT NULL
GROUP BY ALL
