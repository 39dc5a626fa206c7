-- The hundred most liked distinct live posts of the scoring year.
WITH d AS (SELECT DISTINCT * FROM posts WHERE state IS NOT NULL AND state <> -20 AND post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' AND likes IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY likes DESC, post_id, author_id) AS INTEGER) AS rank,
             post_id, author_id, post_date, likes FROM d)
SELECT * FROM r WHERE rank <= 100
