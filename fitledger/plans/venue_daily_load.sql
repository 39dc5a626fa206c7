-- Per venue and day: sessions, finished, cancelled and abnormal (distinct sessions).
SELECT venue, CAST(start_ts AS DATE) AS day,
       COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN status = 2 THEN session_id END) AS finished,
       COUNT(DISTINCT CASE WHEN status = 1 THEN session_id END) AS cancelled,
       COUNT(DISTINCT CASE WHEN abnormal_type IN ('late', 'absent') THEN session_id END) AS abnormal
FROM sessions
GROUP BY venue, CAST(start_ts AS DATE)
