WITH days AS (
  SELECT snapshot_date AS day, row_number() OVER (ORDER BY snapshot_date) AS number, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
  FROM (SELECT DISTINCT snapshot_date FROM assignments)
), entries AS (
  SELECT relation_id, session_id, coach_id, start_ts, number, day, following, count(*) AS copies
  FROM assignments JOIN days ON day = snapshot_date GROUP BY ALL
), islands AS (
  SELECT *, number - row_number() OVER (PARTITION BY relation_id, session_id, coach_id, start_ts, copies ORDER BY number) AS island
  FROM entries
)
SELECT relation_id, session_id, coach_id, start_ts, copies, min(day) AS valid_from, CASE WHEN count(following) = count(*) THEN max(following) END AS valid_to
FROM islands GROUP BY relation_id, session_id, coach_id, start_ts, copies, island
