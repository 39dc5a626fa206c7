-- Coach-session pairs added or removed from snapshot 2019-07-23 to 2019-07-24.
(SELECT session_id, coach_id, 'added' AS change FROM assignments WHERE snapshot_date = DATE '2019-07-24'
 EXCEPT
 SELECT session_id, coach_id, 'added' FROM assignments WHERE snapshot_date = DATE '2019-07-23')
UNION ALL
(SELECT session_id, coach_id, 'removed' FROM assignments WHERE snapshot_date = DATE '2019-07-23'
 EXCEPT
 SELECT session_id, coach_id, 'removed' FROM assignments WHERE snapshot_date = DATE '2019-07-24')
