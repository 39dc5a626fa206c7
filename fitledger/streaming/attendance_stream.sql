-- Coach totals of finished sessions, late-or-absent rows and absent rows.
SELECT a.coach_id, COUNT(DISTINCT a.session_id) AS session_count,
       COUNT(*) FILTER (WHERE s.abnormal_type IN ('late', 'absent')) AS abnormal_count,
       COUNT(*) FILTER (WHERE s.abnormal_type = 'absent') AS absent_count
FROM assignments a JOIN sessions s ON s.session_id = a.session_id AND s.status = 2
WHERE a.snapshot_date = DATE '2019-07-24'
  AND CAST(a.start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
GROUP BY a.coach_id
