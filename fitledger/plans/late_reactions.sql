-- Rows only in snapshot 2019-08-28 although created before it, per day and kind.
SELECT CAST(n.created_ts AS DATE) AS day, n.kind, COUNT(*) AS late_rows
FROM reactions n
WHERE n.snapshot_date = DATE '2019-08-28' AND n.created_ts < TIMESTAMP '2019-08-28 00:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM reactions o
    WHERE o.snapshot_date = DATE '2019-08-27'
      AND o.user_id IS NOT DISTINCT FROM n.user_id AND o.kind IS NOT DISTINCT FROM n.kind
      AND o.target_type IS NOT DISTINCT FROM n.target_type AND o.target_id IS NOT DISTINCT FROM n.target_id
      AND o.like_count IS NOT DISTINCT FROM n.like_count AND o.created_ts IS NOT DISTINCT FROM n.created_ts)
GROUP BY 1, 2
