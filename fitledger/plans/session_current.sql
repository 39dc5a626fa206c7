-- One row per session: latest update, ties by status, abnormality, course, venue.
SELECT session_id, course_id, venue, start_ts, status, abnormal_type, updated_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY session_id
        ORDER BY updated_ts DESC NULLS LAST, status DESC NULLS LAST, abnormal_type DESC NULLS LAST,
                 course_id DESC NULLS LAST, venue DESC NULLS LAST, start_ts DESC NULLS LAST) AS rn
    FROM sessions
) WHERE rn = 1
