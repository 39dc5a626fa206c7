-- Session rows eligible for the course bonus as intended: finished, listed
-- course, and normal or late.
SELECT session_id, course_id, venue, status, abnormal_type
FROM sessions
WHERE status = 2 AND course_id IN ('5a1c0000c0c5000000000100', '5a1fd41fc0c5000000000125', '5a23a83ec0c500000000014a', '5a2b507cc0c5000000000194', '5a2f249bc0c50000000001b9', '5a32f8bac0c50000000001de', '5a3aa0f8c0c5000000000228', '5a3e7517c0c500000000024d', '5a49f174c0c50000000002bc', '5a60ea2ec0c500000000039a')
  AND (abnormal_type IS NULL OR abnormal_type = 'late')
