-- Assignment rows of snapshot 2019-07-24 failing the start-time checks.
SELECT relation_id, session_id, coach_id, start_ts, issue FROM (
    SELECT a.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = a.session_id) THEN 'missing_session'
                WHEN a.start_ts IS NULL THEN 'null_start'
                WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = a.session_id AND s.start_ts = a.start_ts)
                     THEN 'start_mismatch' END AS issue
    FROM assignments a WHERE a.snapshot_date = DATE '2019-07-24'
) WHERE issue IS NOT NULL
