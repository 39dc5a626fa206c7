-- Per post day: distinct live posts and the counters of distinct live rows.
WITH d AS (SELECT DISTINCT * FROM posts WHERE state IS NOT NULL AND state <> -20 AND post_date IS NOT NULL)
SELECT post_date AS day, COUNT(DISTINCT post_id) AS posts,
       CAST(SUM(likes) AS BIGINT) AS likes, CAST(SUM(comments) AS BIGINT) AS comments,
       CAST(SUM(favorites) AS BIGINT) AS favorites, CAST(SUM(internal_shares + external_shares) AS BIGINT) AS shares
FROM d GROUP BY post_date
