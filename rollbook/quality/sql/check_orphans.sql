WITH pointers(table_name, column_name, parent, sent) AS (
    SELECT 'k12_enrollment', unnest(['school_id', 'lea_id']), unnest(['school', 'lea']), unnest([school_id, lea_id])
    FROM (SELECT 1) LEFT JOIN k12_enrollment ON true
    UNION ALL
    SELECT
        'course_section', unnest(['school_id', 'student_id']), unnest(['school', 'pupil']),
        unnest([school_id, student_id])
    FROM (SELECT 1) LEFT JOIN course_section ON true
    UNION ALL
    SELECT 'staff_assignment', 'school_id', 'school', school_id FROM (SELECT 1) LEFT JOIN staff_assignment ON true
    UNION ALL
    SELECT 'ps_enrollment', 'institution_id', 'ps_institution', institution_id
    FROM (SELECT 1) LEFT JOIN ps_enrollment ON true
    UNION ALL
    SELECT 'discipline', 'student_id', 'pupil', student_id FROM (SELECT 1) LEFT JOIN discipline ON true
    UNION ALL
    SELECT 'program_participation', 'student_id', 'pupil', student_id
    FROM (SELECT 1) LEFT JOIN program_participation ON true
    UNION ALL
    SELECT 'ps_academic_record', 'student_id', 'student', student_id
    FROM (SELECT 1) LEFT JOIN ps_academic_record ON true
), parents(parent, id) AS (
    SELECT org_kind, org_id FROM org_rows
    UNION SELECT 'pupil', student_id FROM stays
    UNION SELECT 'student', student_id FROM terms
)
SELECT
    table_name, column_name, count(val) AS checked, count(val) FILTER (id IS NULL) AS orphan_rows,
    count(DISTINCT val) FILTER (id IS NULL) AS orphan_values,
    CASE WHEN orphan_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT *, nullif(upper(rtrim(sent)), '') AS val FROM pointers) p
LEFT JOIN parents ON parents.parent = p.parent AND id = val
GROUP BY table_name, column_name
