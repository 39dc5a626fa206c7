-- One row per coach: latest update, ties by status, employee id, occupation.
SELECT coach_id, nickname, name, occupation_type, region, employee_id, status, updated_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coach_id
        ORDER BY updated_ts DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST,
                 occupation_type DESC NULLS LAST, nickname DESC NULLS LAST, name DESC NULLS LAST,
                 region DESC NULLS LAST) AS rn
    FROM coaches
) WHERE rn = 1
