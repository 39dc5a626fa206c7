-- Users with two or more level rows in snapshot 2019-08-19.
SELECT user_id, COUNT(*) AS rows, COUNT(DISTINCT followers) AS distinct_followers
FROM user_levels WHERE snapshot_date = DATE '2019-08-19'
GROUP BY user_id HAVING COUNT(*) >= 2
