SELECT
    id AS fact_id,
    try_cast(vals[2] AS BIGINT) AS school_year,
    try_cast(vals[3] AS BIGINT) AS dim_school_id,
    try_cast(vals[4] AS BIGINT) AS dim_student_id,
    try_cast(vals[5] AS BIGINT) AS student_count,
    CASE WHEN regexp_full_match(vals[6], '-?\d+(\.\d+)?') THEN
        try_cast(round(try_cast(vals[6] AS DECIMAL(38, 20)), 2) AS DECIMAL(5, 2))
    END AS fte,
    times[7] AS record_start,
    times[8] AS record_end
FROM current_lines
WHERE source_table = 'enrollments'
    AND dim_school_id IN (SELECT dim_school_id FROM migrate_school_extract)
    AND dim_student_id IN (SELECT dim_student_id FROM migrate_student_extract)
