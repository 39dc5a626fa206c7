-- Per Monday week: authors and posts with a counted live post.
SELECT CAST(date_trunc('week', post_date) AS DATE) AS week_start,
       COUNT(DISTINCT author_id) AS authors, COUNT(DISTINCT post_id) AS posts
FROM posts WHERE state IS NOT NULL AND state <> -20 AND unmark = 1 AND post_date IS NOT NULL
GROUP BY 1
