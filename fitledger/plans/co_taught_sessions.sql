-- Period sessions taught by two or more distinct coaches.
SELECT session_id, COUNT(DISTINCT coach_id) AS coaches, list_sort(list_distinct(list(coach_id))) AS coach_ids
FROM (SELECT relation_id, session_id, coach_id, start_ts
    FROM assignments
    WHERE snapshot_date = DATE '2019-07-24'
      AND CAST(start_ts AS DATE) BETWEEN DATE '2019-06-26' AND DATE '2019-07-25') p
GROUP BY session_id
HAVING COUNT(DISTINCT coach_id) >= 2
