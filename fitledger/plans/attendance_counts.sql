-- Per coach and venue plus the 'all' total: distinct finished sessions,
-- late-or-absent rows and absent rows in the pay period.
WITH period AS (
    SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
),
joined AS (
    SELECT p.coach_id, p.session_id, s.venue, s.abnormal_type
    FROM period p JOIN sessions s ON s.session_id = p.session_id AND s.status = 2
),
labelled AS (
    SELECT coach_id, session_id, venue, abnormal_type FROM joined
    UNION ALL
    SELECT coach_id, session_id, 'all', abnormal_type FROM joined
)
SELECT coach_id, venue,
       COUNT(DISTINCT session_id) AS session_count,
       COUNT(*) FILTER (WHERE abnormal_type IN ('late', 'absent')) AS abnormal_count,
       COUNT(*) FILTER (WHERE abnormal_type = 'absent') AS absent_count
FROM labelled
GROUP BY coach_id, venue
