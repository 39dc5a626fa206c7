-- Row counts of assignment snapshot 2019-07-24.
SELECT DATE '2019-07-24' AS snapshot_date,
       COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM assignments WHERE snapshot_date = DATE '2019-07-24')) AS distinct_rows,
       COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT coach_id) AS coaches,
       COUNT(*) FILTER (WHERE start_ts IS NULL) AS null_start
FROM assignments WHERE snapshot_date = DATE '2019-07-24'
