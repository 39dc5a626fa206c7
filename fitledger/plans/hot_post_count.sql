-- Hot posts with a non-negative state per author in the year.
SELECT user_id, COUNT(*) AS hot FROM post_honors
WHERE snapshot_date = DATE '2019-08-28' AND kind = 'hot' AND state >= 0 AND honor_date BETWEEN DATE '2018-08-26' AND DATE '2019-08-25'
GROUP BY user_id
