-- Class settlement as written: per coach and venue plus an 'all' total, distinct
-- finished sessions, late-or-absent rows, net sessions and the tiered bonus.
WITH period AS (
    SELECT coach_id, session_id
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
),
joined AS (
    SELECT p.coach_id, p.session_id, s.venue, s.abnormal_type
    FROM period p JOIN sessions s ON s.session_id = p.session_id
    WHERE s.status = 2
),
labelled AS (
    SELECT coach_id, session_id, venue, abnormal_type FROM joined
    UNION ALL
    SELECT coach_id, session_id, 'all' AS venue, abnormal_type FROM joined
),
counts AS (
    SELECT coach_id, venue,
           COUNT(DISTINCT session_id) AS session_count,
           CAST(SUM(CASE WHEN abnormal_type IN ('late', 'absent') THEN 1 ELSE 0 END) AS BIGINT) AS abnormal_count,
           CAST(SUM(CASE WHEN abnormal_type = 'absent' THEN 1 ELSE 0 END) AS BIGINT) AS absent_count
    FROM labelled
    GROUP BY coach_id, venue
),
roster AS (
    SELECT coach_id, nickname, name, occupation_type, region, employee_id
    FROM coaches WHERE status = '上线'
)
SELECT c.coach_id, c.venue, c.session_count, c.abnormal_count,
       c.session_count - c.abnormal_count AS net_sessions,
       CAST(CASE
           WHEN r.occupation_type = 'fulltime' AND c.session_count - c.absent_count >= 84 THEN 20
           WHEN r.occupation_type = 'fulltime' AND c.session_count - c.absent_count >= 72 THEN 12
           WHEN r.occupation_type = 'parttime' AND c.session_count - c.absent_count >= 40 THEN 4
           WHEN r.occupation_type = 'parttime' AND c.session_count - c.absent_count >= 24 THEN 2
           ELSE 0 END AS INTEGER) AS bonus,
       r.nickname, r.name, r.occupation_type, r.region, r.employee_id
FROM counts c LEFT JOIN roster r ON r.coach_id = c.coach_id
