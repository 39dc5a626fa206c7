-- Authors of live posts without a level row in snapshot 2019-08-19.
SELECT author_id, COUNT(*) AS live_posts, MAX(post_date) AS last_post_date
FROM posts
WHERE state IS NOT NULL AND state <> -20 AND author_id NOT IN (SELECT user_id FROM user_levels WHERE snapshot_date = DATE '2019-08-19')
GROUP BY author_id
