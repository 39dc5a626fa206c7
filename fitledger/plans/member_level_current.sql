-- Each user's row from the latest snapshot holding the user.
SELECT user_id, user_name, level, followers, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC, followers DESC NULLS LAST,
                                 level DESC NULLS LAST, user_name DESC NULLS LAST) AS rn
    FROM user_levels
) WHERE rn = 1
