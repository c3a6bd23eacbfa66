-- Account rows that may be linked.
SELECT user_id, nullif(login_id, '') AS login_id, nullif(replace(sortable_name, ' ', ''), '') AS name
FROM lms_users
WHERE status = 'active' AND created_by_sis AND user_id IN (SELECT user_id FROM feed_keys)
