-- Streamed likes per user equal the batch likes per user, 2018-08-26 up to 2019-08-25.
SELECT user_id, CAST(SUM(like_count) AS BIGINT) AS likes_sent FROM reactions
WHERE snapshot_date = DATE '2019-08-28' AND kind = 'like' AND target_type = 'Entry'
  AND created_ts >= TIMESTAMP '2018-08-26 00:00:00' AND created_ts < TIMESTAMP '2019-08-25 00:00:00'
GROUP BY user_id
