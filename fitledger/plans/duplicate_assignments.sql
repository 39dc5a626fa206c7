-- Assignment rows repeated within a snapshot, with their number of copies.
SELECT snapshot_date, relation_id, session_id, coach_id, start_ts, COUNT(*) AS copies
FROM assignments
GROUP BY ALL
HAVING COUNT(*) >= 2
