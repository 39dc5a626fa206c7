-- Passed verifications per user whose pass time lies in the scoring year.
SELECT user_id, COUNT(verification_id) AS verifications FROM verifications
WHERE snapshot_date = DATE '2019-08-28' AND state = 20 AND subtype_id <> '5c8f3a107b92000000000005'
  AND passed_ms IS NOT NULL
  AND passed_ms // 1000 >= epoch(TIMESTAMP '2018-08-26 00:00:00')
  AND passed_ms // 1000 < epoch(TIMESTAMP '2019-08-26 00:00:00')
GROUP BY user_id
