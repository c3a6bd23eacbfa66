-- How the feeds are stored changes nothing.
SELECT * FROM weekly_features
