-- Finished sessions and venues per course name and calendar month.
SELECT c.course_name, CAST(date_trunc('month', CAST(s.start_ts AS DATE)) AS DATE) AS month,
       COUNT(DISTINCT s.session_id) AS sessions, COUNT(DISTINCT s.venue) AS venues
FROM sessions s LEFT JOIN courses c ON c.course_id = s.course_id
WHERE s.status = 2
GROUP BY 1, 2
