WITH stored AS (
  SELECT post_id, max(likes) AS likes_stored, max(comments) AS comments_stored, max(favorites) AS bookmarks_stored
  FROM posts WHERE state <> -20 AND post_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25' GROUP BY post_id
), reacted AS (
  SELECT target_id, sum(like_count) FILTER (kind = 'like' AND target_type = 'Entry') AS likes,
    count(*) FILTER (kind = 'bookmark' AND target_type = 'entry') AS bookmarks
  FROM (SELECT DISTINCT * FROM reactions WHERE snapshot_date = DATE '2019-08-28') GROUP BY target_id
), commented AS (
  SELECT target_id, count(DISTINCT comment_id) AS comments
  FROM comments WHERE snapshot_date = DATE '2019-08-28' AND target_type = 'entry' GROUP BY target_id
), compared AS (
  SELECT post_id, likes_stored, coalesce(r.likes, 0)::BIGINT AS likes_recorded, comments_stored,
    coalesce(c.comments, 0) AS comments_recorded, bookmarks_stored, coalesce(r.bookmarks, 0) AS bookmarks_recorded
  FROM stored LEFT JOIN reacted r ON r.target_id = post_id LEFT JOIN commented c ON c.target_id = post_id
)
SELECT * FROM compared
WHERE likes_stored IS DISTINCT FROM likes_recorded OR comments_stored IS DISTINCT FROM comments_recorded
  OR bookmarks_stored IS DISTINCT FROM bookmarks_recorded
