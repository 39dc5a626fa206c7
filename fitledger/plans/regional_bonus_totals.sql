-- Per region and occupation: coaches settled, tier counts and bonus total over
-- the 'all' rows of the corrected settlement.
WITH period AS (
    SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
),
joined AS (
    SELECT p.coach_id, p.session_id, s.abnormal_type
    FROM period p JOIN sessions s ON s.session_id = p.session_id AND s.status = 2
),
counts AS (
    SELECT coach_id,
           COUNT(DISTINCT session_id) AS session_count,
           COUNT(DISTINCT CASE WHEN abnormal_type = 'absent' THEN session_id END) AS absent_count
    FROM joined GROUP BY coach_id
),
rows AS (
    SELECT r.region, r.occupation_type, c.session_count - c.absent_count AS n
    FROM counts c LEFT JOIN (SELECT * FROM coaches WHERE status = '上线') r ON r.coach_id = c.coach_id
),
bonus AS (SELECT region, occupation_type, CAST(CASE
           WHEN occupation_type = 'fulltime' AND n >= 84 THEN 20
           WHEN occupation_type = 'fulltime' AND n >= 72 THEN 12
           WHEN occupation_type = 'parttime' AND n >= 40 THEN 4
           WHEN occupation_type = 'parttime' AND n >= 24 THEN 2
           ELSE 0 END AS INTEGER) AS bonus FROM rows)
SELECT region, occupation_type, COUNT(*) AS coaches,
       COUNT(*) FILTER (WHERE bonus IN (20, 4)) AS upper_tier,
       COUNT(*) FILTER (WHERE bonus IN (12, 2)) AS lower_tier,
       CAST(SUM(bonus) AS BIGINT) AS bonus_total
FROM bonus GROUP BY region, occupation_type
