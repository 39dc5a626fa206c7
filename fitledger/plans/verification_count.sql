-- Passed verifications per user with the as-written upper bound pattern.
SELECT user_id, COUNT(verification_id) AS verifications FROM verifications
WHERE snapshot_date = DATE '2019-08-28' AND state = 20 AND subtype_id <> '5c8f3a107b92000000000005'
  AND passed_ms IS NOT NULL
  AND passed_ms // 1000 >= epoch(TIMESTAMP '2018-08-26 00:00:00')
  AND strftime(make_timestamp((passed_ms // 1000) * 1000000), '%Y-%M-%d %I:%M:%S') <= '2019-08-25'
GROUP BY user_id
