-- Per day and kind: distinct reacting users and reaction rows.
SELECT CAST(created_ts AS DATE) AS day, kind, COUNT(DISTINCT user_id) AS users, COUNT(*) AS rows
FROM reactions WHERE snapshot_date = DATE '2019-08-28' AND created_ts IS NOT NULL
GROUP BY 1, 2
