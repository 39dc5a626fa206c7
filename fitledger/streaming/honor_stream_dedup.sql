-- One row per honor id with its copies and the greatest kind, user and post.
SELECT honor_id, MAX(kind) AS kind, MAX(user_id) AS user_id, MAX(post_id) AS post_id, COUNT(*) AS copies
FROM post_honors WHERE snapshot_date = DATE '2019-08-28'
GROUP BY honor_id
