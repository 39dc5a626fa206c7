-- Class settlement corrected: abnormal and absent sessions counted once per
-- coach and label, and the bonus paid on the 'all' row only.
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
),
counts AS (
    SELECT coach_id, venue,
           COUNT(DISTINCT session_id) AS session_count,
           COUNT(DISTINCT CASE WHEN abnormal_type IN ('late', 'absent') THEN session_id END) AS abnormal_count,
           COUNT(DISTINCT CASE WHEN abnormal_type = 'absent' THEN session_id END) AS absent_count
    FROM labelled
    GROUP BY coach_id, venue
),
rows AS (
    SELECT c.*, r.nickname, r.name, r.occupation_type, r.region, r.employee_id,
           c.session_count - c.absent_count AS n
    FROM counts c LEFT JOIN (SELECT * FROM coaches WHERE status = '上线') r ON r.coach_id = c.coach_id
)
SELECT coach_id, venue, session_count, abnormal_count, session_count - abnormal_count AS net_sessions,
       CASE WHEN venue = 'all' THEN CAST(CASE
           WHEN occupation_type = 'fulltime' AND n >= 84 THEN 20
           WHEN occupation_type = 'fulltime' AND n >= 72 THEN 12
           WHEN occupation_type = 'parttime' AND n >= 40 THEN 4
           WHEN occupation_type = 'parttime' AND n >= 24 THEN 2
           ELSE 0 END AS INTEGER) ELSE CAST(0 AS INTEGER) END AS bonus,
       nickname, name, occupation_type, region, employee_id
FROM rows
