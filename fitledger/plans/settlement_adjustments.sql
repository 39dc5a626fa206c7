WITH finished AS (
  SELECT session_id, bool_or(coalesce(abnormal_type = 'absent', false)) AS absent
  FROM sessions WHERE status = 2 GROUP BY session_id
), held AS (
  SELECT DISTINCT coach_id, a.session_id, absent, snapshot_date = DATE '2019-07-24' AS final
  FROM assignments a JOIN finished f ON f.session_id = a.session_id
  WHERE snapshot_date IN (DATE '2019-07-23', DATE '2019-07-24')
    AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
), counts AS (
  SELECT coach_id, session_id, absent, bool_or(NOT final) AS was, bool_or(final) AS now FROM held GROUP BY ALL
), totals AS (
  SELECT coach_id, count(*) FILTER (was) AS old_sessions, count(*) FILTER (now) AS new_sessions,
    count(*) FILTER (now AND NOT was) AS added, count(*) FILTER (was AND NOT now) AS removed,
    count(*) FILTER (was AND NOT absent) AS old_paid, count(*) FILTER (now AND NOT absent) AS new_paid
  FROM counts GROUP BY coach_id
), tiers(occupation_type, least, most, bonus) AS (
  VALUES ('fulltime', 84, 1000000, 20), ('fulltime', 72, 83, 12), ('parttime', 40, 1000000, 4), ('parttime', 24, 39, 2)
), roster AS (
  SELECT coach_id, least, most, bonus FROM coaches JOIN tiers USING (occupation_type) WHERE status = '上线'
), paid AS (
  SELECT t.*,
    coalesce((SELECT max(bonus) FROM roster r WHERE r.coach_id = t.coach_id AND old_paid BETWEEN least AND most), 0)::INT AS old_bonus,
    coalesce((SELECT max(bonus) FROM roster r WHERE r.coach_id = t.coach_id AND new_paid BETWEEN least AND most), 0)::INT AS new_bonus
  FROM totals t
)
SELECT coach_id, old_sessions, new_sessions, added, removed, old_bonus, new_bonus, new_bonus - old_bonus AS bonus_change FROM paid
