SELECT coach_id, s.start_ts, count(DISTINCT s.session_id) AS sessions,
  list_sort(list(DISTINCT s.session_id)) AS session_ids, count(DISTINCT venue) AS venues
FROM assignments a JOIN sessions s ON s.session_id = a.session_id
WHERE snapshot_date = DATE '2019-07-24' AND status = 2
  AND CAST(a.start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
GROUP BY coach_id, s.start_ts HAVING count(DISTINCT s.session_id) > 1
