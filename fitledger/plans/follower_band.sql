-- Level rows of snapshot 2019-08-19 with follower band points (NULL -> 100).
SELECT user_id, user_name, level, followers,
       CAST(CASE WHEN followers < 500 THEN 1 WHEN followers < 1000 THEN 10 WHEN followers < 5000 THEN 20
                 WHEN followers < 10000 THEN 30 WHEN followers < 50000 THEN 50 WHEN followers < 100000 THEN 60
                 WHEN followers < 250000 THEN 70 WHEN followers < 500000 THEN 80
                 WHEN followers < 1000000 THEN 90 ELSE 100 END AS INTEGER) AS follower_points
FROM user_levels WHERE snapshot_date = DATE '2019-08-19'
