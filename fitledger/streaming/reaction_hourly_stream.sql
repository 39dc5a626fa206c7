-- Reactions per clock hour of creation and kind.
SELECT date_trunc('hour', created_ts) AS window_start, date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS window_end,
       kind, COUNT(*) AS rows, CAST(SUM(like_count) AS BIGINT) AS like_total
FROM reactions WHERE snapshot_date = DATE '2019-08-28' AND created_ts IS NOT NULL
GROUP BY 1, 2, 3
