-- Per author of live posts: counted posts in the week and year, campaign posts
-- and engagement received on the year's posts.
SELECT author_id,
       COUNT(*) FILTER (WHERE unmark = 1 AND post_date BETWEEN DATE '2019-08-19' AND DATE '2019-08-25') AS week_posts,
       COUNT(*) FILTER (WHERE unmark = 1 AND post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25') AS year_posts,
       COUNT(*) FILTER (WHERE unmark = 1 AND post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' AND hashtag_type = 'operation') AS campaign_posts,
       CAST(SUM(CASE WHEN post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' THEN internal_shares + external_shares ELSE 0 END) AS BIGINT) AS shares_received,
       CAST(SUM(CASE WHEN post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' THEN likes ELSE 0 END) AS BIGINT) AS likes_received,
       CAST(SUM(CASE WHEN post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' THEN comments ELSE 0 END) AS BIGINT) AS comments_received,
       CAST(SUM(CASE WHEN post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' THEN favorites ELSE 0 END) AS BIGINT) AS bookmarks_received
FROM posts WHERE state IS NOT NULL AND state <> -20
GROUP BY author_id
