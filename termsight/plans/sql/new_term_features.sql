-- The same features and links, with the new files in place of the historical feeds.
WITH weekly_assignments AS (FROM ingest_assignment_files),
     weekly_page_views AS (FROM new_term_page_views),
     weekly_url_counts AS (FROM new_term_url_counts)
SELECT * FROM (${linked_early_features})
