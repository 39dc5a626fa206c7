-- Every comment of snapshot 2019-08-28 with the creation time in its id.
SELECT comment_id, author_id, target_type,
       CASE WHEN regexp_matches(comment_id, '^[0-9a-fA-F]{8}')
            THEN make_timestamp(('0x' || substr(comment_id, 1, 8))::BIGINT * 1000000) END AS created_ts
FROM comments WHERE snapshot_date = DATE '2019-08-28'
