-- Commenter-to-author edges weighted by comments on posts.
SELECT c.author_id AS from_user, p.author_id AS to_user, COUNT(*) AS comments
FROM comments c JOIN (SELECT DISTINCT post_id, author_id FROM posts) p ON p.post_id = c.target_id
WHERE c.snapshot_date = DATE '2019-08-28' AND c.target_type = 'entry'
GROUP BY 1, 2
