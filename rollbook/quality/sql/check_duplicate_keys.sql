WITH keyed(table_name, row_id, parts) AS (
    SELECT 'k12_enrollment', enrollment_id, [student_id, lea_id, school_id, entry_date::VARCHAR]
    FROM k12_enrollment
    UNION ALL
    SELECT 'k12_person_race', race_row_id, [student_id, lea_id, school_id, school_year::VARCHAR, race_type]
    FROM k12_person_race
    UNION ALL
    SELECT
        'course_section', course_row_id,
        [student_id, lea_id, school_id, school_year::VARCHAR, course_code, entry_date::VARCHAR]
    FROM course_section
    UNION ALL
    SELECT 'org_directory', org_row_id, [hex(org_kind), org_id, school_year::VARCHAR, record_start::DATE::VARCHAR]
    FROM org_directory
    UNION ALL
    SELECT
        'code_crosswalk', crosswalk_id,
        [school_year::VARCHAR, table_name, table_filter, coalesce(input_code, output_code)]
    FROM code_crosswalk
)
SELECT table_name, min(row_id) AS first_id, max(row_id) AS last_id, count(*) AS row_count
FROM keyed
GROUP BY table_name, [coalesce(upper(rtrim(part)), '') FOR part IN parts]
HAVING count(*) > 1
