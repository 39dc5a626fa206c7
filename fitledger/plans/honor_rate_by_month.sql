-- Per month of posting: live posts and the shares hot and featured.
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', post_date) AS DATE) AS month, post_id
           FROM posts WHERE state IS NOT NULL AND state <> -20 AND post_date IS NOT NULL),
h AS (SELECT * FROM post_honors WHERE snapshot_date = DATE '2019-08-28'),
c AS (
    SELECT month, COUNT(*) AS posts,
           COUNT(*) FILTER (WHERE post_id IN (SELECT post_id FROM h WHERE kind = 'hot')) AS hot_posts,
           COUNT(*) FILTER (WHERE post_id IN (SELECT post_id FROM h WHERE kind = 'featured')) AS featured_posts
    FROM m GROUP BY month
)
SELECT month, posts, hot_posts, featured_posts, hot_posts / posts AS hot_rate, featured_posts / posts AS featured_rate
FROM c
