-- Every verification of snapshot 2019-08-28 with its pass time in whole seconds.
SELECT verification_id, user_id, state, subtype_id,
       make_timestamp((passed_ms // 1000) * 1000000) AS passed_at
FROM verifications WHERE snapshot_date = DATE '2019-08-28'
