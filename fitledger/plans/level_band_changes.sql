-- Users whose band points differ between snapshots 2019-08-18 and 2019-08-19.
WITH o AS (SELECT user_id, MAX(CAST(CASE WHEN followers < 500 THEN 1 WHEN followers < 1000 THEN 10 WHEN followers < 5000 THEN 20
                 WHEN followers < 10000 THEN 30 WHEN followers < 50000 THEN 50 WHEN followers < 100000 THEN 60
                 WHEN followers < 250000 THEN 70 WHEN followers < 500000 THEN 80
                 WHEN followers < 1000000 THEN 90 ELSE 100 END AS INTEGER)) AS p FROM user_levels WHERE snapshot_date = DATE '2019-08-18' GROUP BY 1),
n AS (SELECT user_id, MAX(CAST(CASE WHEN followers < 500 THEN 1 WHEN followers < 1000 THEN 10 WHEN followers < 5000 THEN 20
                 WHEN followers < 10000 THEN 30 WHEN followers < 50000 THEN 50 WHEN followers < 100000 THEN 60
                 WHEN followers < 250000 THEN 70 WHEN followers < 500000 THEN 80
                 WHEN followers < 1000000 THEN 90 ELSE 100 END AS INTEGER)) AS p FROM user_levels WHERE snapshot_date = DATE '2019-08-19' GROUP BY 1)
SELECT COALESCE(o.user_id, n.user_id) AS user_id, o.p AS old_points, n.p AS new_points
FROM o FULL OUTER JOIN n ON o.user_id = n.user_id
WHERE o.p IS DISTINCT FROM n.p
