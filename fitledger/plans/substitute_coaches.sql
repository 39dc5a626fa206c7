WITH assigned AS (SELECT DISTINCT coach_id, session_id FROM assignments WHERE snapshot_date = DATE '2019-07-25'),
held AS (SELECT a.coach_id, s.* FROM assigned a JOIN sessions s USING (session_id)),
experience AS (
  SELECT course_id, venue, coach_id, count(DISTINCT session_id) AS experience FROM held
  WHERE status = 2 AND coach_id IN (SELECT coach_id FROM coaches WHERE status = '上线') GROUP BY ALL
),
coming AS (
  SELECT DISTINCT session_id, course_id, venue, start_ts FROM sessions
  WHERE status = 0 AND start_ts >= TIMESTAMP '2019-07-26' AND course_id IS NOT NULL AND venue IS NOT NULL
),
free AS (
  SELECT c.*, e.coach_id, e.experience FROM coming c JOIN experience e USING (course_id, venue)
  WHERE NOT EXISTS (
    FROM held h WHERE h.coach_id = e.coach_id AND h.status IS DISTINCT FROM 1
      AND h.start_ts > c.start_ts - INTERVAL 1 HOUR AND h.start_ts < c.start_ts + INTERVAL 1 HOUR
  )
)
SELECT session_id, course_id, venue, start_ts,
  row_number() OVER (PARTITION BY session_id, course_id, venue, start_ts ORDER BY experience DESC, coach_id)::INT AS rank,
  coach_id, experience
FROM free QUALIFY rank <= 3
