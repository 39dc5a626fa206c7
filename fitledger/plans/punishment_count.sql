-- Cases decided as punishment per reported user, all time.
SELECT user_id, COUNT(*) AS punishments FROM reports
WHERE snapshot_date = DATE '2019-08-28' AND decision = 'punish'
GROUP BY user_id
