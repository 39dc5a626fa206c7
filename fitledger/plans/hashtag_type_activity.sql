-- Per hashtag type: the year's distinct live posts, authors and likes.
WITH d AS (SELECT DISTINCT * FROM posts WHERE state IS NOT NULL AND state <> -20 AND post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25')
SELECT hashtag_type, COUNT(DISTINCT post_id) AS posts, COUNT(DISTINCT author_id) AS authors,
       CAST(SUM(likes) AS BIGINT) AS likes
FROM d GROUP BY hashtag_type
