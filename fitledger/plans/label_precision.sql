-- Per label on posts: tagged posts, removed ones and the removed share.
WITH tagged AS (SELECT DISTINCT label_id, entity_id AS post_id FROM post_tags WHERE entity_type = 'entry'),
flags AS (SELECT post_id, bool_or(state = -20) AS removed FROM posts GROUP BY post_id)
SELECT t.label_id, COUNT(*) AS tagged_posts, COUNT(*) FILTER (WHERE f.removed) AS removed_posts,
       COUNT(*) FILTER (WHERE f.removed) / COUNT(*) AS removed_share,
       COALESCE(t.label_id IN (37, 59, 322, 386, 417), false) AS counted_as_misconduct
FROM tagged t JOIN flags f ON f.post_id = t.post_id
GROUP BY t.label_id
