-- Per coach roster row and pay period: net sessions, bonus and the change from the
-- previous period of the same row.
WITH per_period AS (
WITH rows AS (
    SELECT coach_id, session_id,
           CASE WHEN day(CAST(start_ts AS DATE)) >= 26
                THEN CAST(date_trunc('month', CAST(start_ts AS DATE)) + INTERVAL 1 MONTH + INTERVAL 24 DAY AS DATE)
                ELSE CAST(date_trunc('month', CAST(start_ts AS DATE)) + INTERVAL 24 DAY AS DATE) END AS period_end
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24' AND start_ts IS NOT NULL
),
counts AS (
    SELECT period_end, r.coach_id,
           COUNT(DISTINCT r.session_id) AS session_count,
           COUNT(*) FILTER (WHERE s.abnormal_type IN ('late', 'absent')) AS abnormal_count,
           COUNT(*) FILTER (WHERE s.abnormal_type = 'absent') AS absent_count
    FROM rows r JOIN sessions s ON s.session_id = r.session_id AND s.status = 2
    GROUP BY period_end, r.coach_id
),
out AS (
    SELECT c.*, k.employee_id, k.occupation_type, c.session_count - c.absent_count AS n
    FROM counts c LEFT JOIN (SELECT * FROM coaches WHERE status = '上线') k ON k.coach_id = c.coach_id
)
SELECT period_end, coach_id, employee_id, occupation_type, session_count, abnormal_count,
       session_count - abnormal_count AS net_sessions, CAST(CASE
           WHEN occupation_type = 'fulltime' AND n >= 84 THEN 20
           WHEN occupation_type = 'fulltime' AND n >= 72 THEN 12
           WHEN occupation_type = 'parttime' AND n >= 40 THEN 4
           WHEN occupation_type = 'parttime' AND n >= 24 THEN 2
           ELSE 0 END AS INTEGER) AS bonus
FROM out
)
SELECT coach_id, employee_id, period_end, net_sessions, bonus,
       lag(bonus) OVER (PARTITION BY coach_id, employee_id ORDER BY period_end) AS previous_bonus,
       bonus - lag(bonus) OVER (PARTITION BY coach_id, employee_id ORDER BY period_end) AS bonus_change
FROM per_period
