-- Assignment rows of snapshot 2019-07-24 whose session starts on a day of the
-- 2019-06-26..2019-07-25 pay period.
SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25'
