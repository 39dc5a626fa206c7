-- Sessions holding two or more distinct rows, with their abnormality values.
WITH d AS (SELECT DISTINCT * FROM sessions)
SELECT session_id, COUNT(*) AS versions,
       COALESCE(list_sort(list_distinct(list(abnormal_type) FILTER (WHERE abnormal_type IS NOT NULL))), []::VARCHAR[]) AS abnormal_types,
       bool_or(abnormal_type IS NULL) AS has_null_abnormal
FROM d GROUP BY session_id HAVING COUNT(*) >= 2
