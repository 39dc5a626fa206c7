-- Users holding at least one percent of the reaction rows of snapshot 2019-08-28.
WITH r AS (SELECT * FROM reactions WHERE snapshot_date = DATE '2019-08-28')
SELECT user_id, CAST(COUNT(*) AS DOUBLE) AS rows_estimate
FROM r GROUP BY user_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM r)
