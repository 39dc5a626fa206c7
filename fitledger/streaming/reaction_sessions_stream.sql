-- Per-user reaction sessions split by gaps of thirty minutes or more.
WITH r AS (
    SELECT user_id, kind, created_ts FROM reactions
    WHERE snapshot_date = DATE '2019-08-28' AND created_ts IS NOT NULL
),
o AS (
    SELECT *, lag(created_ts) OVER (PARTITION BY user_id ORDER BY created_ts) AS prev FROM r
),
s AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR created_ts >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY created_ts ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT user_id, MIN(created_ts) AS session_start, MAX(created_ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE kind = 'like') AS likes
FROM s GROUP BY user_id, sid
