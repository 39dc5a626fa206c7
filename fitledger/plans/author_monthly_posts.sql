-- Per author and month: counted live posts and campaign posts.
SELECT author_id, CAST(date_trunc('month', post_date) AS DATE) AS month,
       COUNT(*) AS posts, COUNT(*) FILTER (WHERE hashtag_type = 'operation') AS campaign_posts
FROM posts WHERE state IS NOT NULL AND state <> -20 AND unmark = 1 AND post_date IS NOT NULL
GROUP BY 1, 2
