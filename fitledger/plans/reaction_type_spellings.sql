-- Reaction target type spellings per kind, and whether the score counts them.
SELECT kind, target_type, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       COALESCE((kind = 'like' AND target_type = 'Entry') OR (kind = 'bookmark' AND target_type = 'entry'), false) AS counted
FROM reactions WHERE snapshot_date = DATE '2019-08-28'
GROUP BY kind, target_type
