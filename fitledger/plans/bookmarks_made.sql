-- Bookmarks of posts per user, 2018-08-26 up to 2019-08-25.
SELECT user_id, COUNT(*) AS bookmarks_made FROM reactions
WHERE snapshot_date = DATE '2019-08-28' AND kind = 'bookmark' AND target_type = 'entry'
  AND created_ts >= TIMESTAMP '2018-08-26 00:00:00' AND created_ts < TIMESTAMP '2019-08-25 00:00:00'
GROUP BY user_id
