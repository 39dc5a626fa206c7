-- Period-assigned coaches without an online roster row.
WITH p AS (SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25')
SELECT coach_id,
       coach_id IN (SELECT coach_id FROM coaches) AS on_roster,
       COUNT(*) AS assignments, COUNT(DISTINCT session_id) AS sessions
FROM p
WHERE coach_id NOT IN (SELECT coach_id FROM coaches WHERE status = '上线')
GROUP BY coach_id
