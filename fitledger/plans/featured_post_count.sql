-- Featured posts per author, 2018-08-26 up to 2019-08-25.
SELECT user_id, COUNT(*) AS featured FROM post_honors
WHERE snapshot_date = DATE '2019-08-28' AND kind = 'featured'
  AND honor_ts >= TIMESTAMP '2018-08-26 00:00:00' AND honor_ts < TIMESTAMP '2019-08-25 00:00:00'
GROUP BY user_id
