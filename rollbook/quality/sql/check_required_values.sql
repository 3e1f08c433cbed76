WITH required(table_name, row_id, column_name, val) AS (
    SELECT
        'k12_enrollment', enrollment_id,
        unnest(['student_id', 'school_id', 'last_name', 'birthdate', 'entry_date']),
        unnest([student_id, school_id, last_name, birthdate::VARCHAR, entry_date::VARCHAR])
    FROM (SELECT 1) LEFT JOIN k12_enrollment ON true
    UNION ALL
    SELECT
        'org_directory', org_row_id,
        unnest(['org_id', 'org_name', 'record_start']), unnest([org_id, org_name, record_start::VARCHAR])
    FROM (SELECT 1) LEFT JOIN org_directory ON true
    UNION ALL
    SELECT 'course_section', course_row_id, unnest(['student_id', 'course_code']), unnest([student_id, course_code])
    FROM (SELECT 1) LEFT JOIN course_section ON true
    UNION ALL
    SELECT 'staff_assignment', assignment_id, 'staff_id', staff_id
    FROM (SELECT 1) LEFT JOIN staff_assignment ON true
    UNION ALL
    SELECT
        'ps_enrollment', ps_enrollment_id,
        unnest(['student_id', 'institution_id']), unnest([student_id, institution_id])
    FROM (SELECT 1) LEFT JOIN ps_enrollment ON true
)
SELECT
    table_name, column_name, count(row_id) AS checked, count(*) FILTER (offends) AS missing,
    array_to_string((list(row_id ORDER BY row_id) FILTER (offends))[1:10], ', ') AS first_ids
FROM (
    SELECT *, row_id IS NOT NULL AND coalesce(upper(rtrim(val)), '') IN ('', 'MISSING') AS offends FROM required
)
GROUP BY ALL
