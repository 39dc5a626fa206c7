WITH events AS (
  SELECT DISTINCT CAST(created_ts AS DATE) AS day, user_id FROM reactions
  WHERE snapshot_date = DATE '2019-08-28' AND created_ts < TIMESTAMP '2019-08-29'
  UNION
  SELECT CAST(make_timestamp(CAST(CAST('0x' || comment_id[:8] AS BIGINT) * 1000000 AS BIGINT)) AS DATE), author_id FROM comments
  WHERE snapshot_date = DATE '2019-08-28' AND regexp_matches(comment_id, '^[0-9a-fA-F]{8}')
    AND CAST('0x' || comment_id[:8] AS BIGINT) < epoch(TIMESTAMP '2019-08-29')
), calendar AS (
  SELECT CAST(unnest(range(min(day), DATE '2019-08-29', INTERVAL 1 DAY)) AS DATE) AS day FROM events
)
SELECT c.day, count(DISTINCT user_id) FILTER (e.day = c.day) AS users_1,
  count(DISTINCT user_id) FILTER (e.day > c.day - 7) AS users_7, count(DISTINCT user_id) AS users_28
FROM calendar c LEFT JOIN events e ON e.day BETWEEN c.day - 27 AND c.day
GROUP BY c.day
