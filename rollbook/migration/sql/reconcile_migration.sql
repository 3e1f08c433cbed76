WITH counted AS (
    SELECT
        name AS source_table,
        (SELECT count(*) FROM data_lines WHERE source_table = name) AS all_lines,
        (SELECT count(reason) FROM data_lines WHERE source_table = name) AS unsound,
        (SELECT count(*) FROM current_lines WHERE source_table = name) AS source_count,
        target_count
    FROM (
        SELECT 'schools' AS name, count(*) AS target_count FROM migrate_school_extract
        UNION ALL
        SELECT 'students', count(*) FROM migrate_student_extract
        UNION ALL
        SELECT 'enrollments', count(*) FROM migrate_enrollment_extract
    )
)
SELECT
    source_table, all_lines AS data_lines, unsound, all_lines - unsound - source_count AS superseded,
    source_count, target_count, CASE WHEN source_count = target_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM counted
