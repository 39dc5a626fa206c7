WITH pairs AS (
  SELECT DISTINCT coach_id, session_id FROM assignments WHERE snapshot_date = DATE '2019-07-24'
), judged AS (
  SELECT p.*,
    (SELECT min(start_ts) FROM sessions s WHERE s.session_id = p.session_id) AS class_start,
    EXISTS (SELECT 1 FROM assignments a WHERE a.coach_id = p.coach_id AND a.session_id = p.session_id
      AND snapshot_date = DATE '2019-07-24' AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25') AS dated,
    EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = p.session_id
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25') AS held,
    (SELECT list(DISTINCT coalesce(abnormal_type, '-')) FROM sessions s WHERE s.session_id = p.session_id AND status = 2) AS kinds,
    EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = p.session_id) AS known
  FROM pairs p
)
SELECT coach_id, session_id, class_start,
  CASE WHEN NOT known THEN 'unknown_class' WHEN kinds IS NULL THEN 'not_finished' WHEN NOT dated THEN 'other_date'
    WHEN list_contains(kinds, 'absent') THEN 'absent' WHEN list_contains(kinds, 'late') THEN 'late' ELSE 'full' END AS outcome
FROM judged WHERE dated OR held
