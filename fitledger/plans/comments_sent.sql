-- Comments on posts per author, timed by the id, 2018-08-26 up to 2019-08-25.
SELECT author_id, COUNT(*) AS comments_sent
FROM comments
WHERE snapshot_date = DATE '2019-08-28' AND target_type = 'entry'
  AND regexp_matches(comment_id, '^[0-9a-fA-F]{8}')
  AND ('0x' || substr(comment_id, 1, 8))::BIGINT >= epoch(TIMESTAMP '2018-08-26 00:00:00')
  AND ('0x' || substr(comment_id, 1, 8))::BIGINT < epoch(TIMESTAMP '2019-08-25 00:00:00')
GROUP BY author_id
