-- Roster rows of online coaches with their display attributes.
SELECT coach_id, nickname, name, occupation_type, region, employee_id
FROM coaches WHERE status = '上线'
