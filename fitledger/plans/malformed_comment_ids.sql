-- Comment ids that are not 24 lower-case hex digits, over all snapshots.
SELECT comment_id, COUNT(*) AS rows, COUNT(DISTINCT snapshot_date) AS snapshots,
       COALESCE(regexp_matches(comment_id, '^[0-9a-fA-F]{8}'), false) AS has_time
FROM comments
WHERE NOT COALESCE(regexp_full_match(comment_id, '[0-9a-f]{24}'), false)
GROUP BY comment_id
