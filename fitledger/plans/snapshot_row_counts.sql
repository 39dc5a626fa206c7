-- Rows and distinct rows of every dated table per snapshot.
SELECT 'assignments' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT assignments) AS distinct_rows FROM assignments GROUP BY snapshot_date
UNION ALL
SELECT 'user_levels' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT user_levels) AS distinct_rows FROM user_levels GROUP BY snapshot_date
UNION ALL
SELECT 'comments' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT comments) AS distinct_rows FROM comments GROUP BY snapshot_date
UNION ALL
SELECT 'reactions' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT reactions) AS distinct_rows FROM reactions GROUP BY snapshot_date
UNION ALL
SELECT 'post_honors' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT post_honors) AS distinct_rows FROM post_honors GROUP BY snapshot_date
UNION ALL
SELECT 'reports' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT reports) AS distinct_rows FROM reports GROUP BY snapshot_date
UNION ALL
SELECT 'verifications' AS table_name, snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT verifications) AS distinct_rows FROM verifications GROUP BY snapshot_date
