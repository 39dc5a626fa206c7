WITH given AS (
  SELECT DISTINCT user_id AS liker, author_id AS author, post_id
  FROM reactions JOIN posts ON post_id = target_id
  WHERE snapshot_date = DATE '2019-08-28' AND kind = 'like' AND target_type = 'Entry' AND like_count >= 1 AND user_id <> author_id
), totals AS (SELECT liker, count(DISTINCT post_id) AS total FROM given GROUP BY liker),
per_author AS (SELECT liker, author, count(*) AS n FROM given GROUP BY ALL)
SELECT x.liker AS user_a, x.author AS user_b, x.n AS a_to_b, y.n AS b_to_a, x.n / s.total AS a_share, y.n / t.total AS b_share
FROM per_author x JOIN per_author y ON y.liker = x.author AND y.author = x.liker
JOIN totals s ON s.liker = x.liker JOIN totals t ON t.liker = y.liker
WHERE x.liker < x.author
