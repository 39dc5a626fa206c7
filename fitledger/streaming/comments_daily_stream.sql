-- Comments on posts per day (from the id time) and author.
SELECT CAST(make_timestamp(('0x' || substr(comment_id, 1, 8))::BIGINT * 1000000) AS DATE) AS day, author_id,
       COUNT(*) AS comments
FROM comments
WHERE snapshot_date = DATE '2019-08-28' AND target_type = 'entry' AND regexp_matches(comment_id, '^[0-9a-fA-F]{8}')
GROUP BY 1, 2
