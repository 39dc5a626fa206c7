-- Per coach: distinct finished period sessions and the shares late and absent.
WITH joined AS (
    SELECT p.coach_id, p.session_id, s.abnormal_type
    FROM (SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25') p JOIN sessions s ON s.session_id = p.session_id AND s.status = 2
),
c AS (
    SELECT coach_id, COUNT(DISTINCT session_id) AS sessions,
           COUNT(DISTINCT CASE WHEN abnormal_type = 'late' THEN session_id END) AS late_sessions,
           COUNT(DISTINCT CASE WHEN abnormal_type = 'absent' THEN session_id END) AS absent_sessions
    FROM joined GROUP BY coach_id
)
SELECT coach_id, sessions, late_sessions, absent_sessions,
       late_sessions / sessions AS late_rate, absent_sessions / sessions AS absent_rate
FROM c
