WITH sent(table_name, row_id, school_year, column_name, domain, val) AS (
    SELECT
        'k12_enrollment', enrollment_id, school_year,
        unnest(['sex', 'grade_level', 'entry_type', 'exit_type', 'diploma_type']),
        unnest([
            'REFSEX', 'REFGRADELEVEL/000100', 'REFENTRYTYPE', 'REFEXITORWITHDRAWALTYPE', 'REFHIGHSCHOOLDIPLOMATYPE'
        ]),
        unnest([sex, grade_level, entry_type, exit_type, diploma_type])
    FROM k12_enrollment
    UNION ALL
    SELECT 'k12_person_race', race_row_id, school_year, 'race_type', 'REFRACE', race_type FROM k12_person_race
    UNION ALL
    SELECT
        'course_section', course_row_id, school_year, 'course_level', 'REFCOURSELEVELCHARACTERISTIC', course_level
    FROM course_section
    UNION ALL
    SELECT 'discipline', discipline_id, school_year, 'action_taken', 'REFDISCIPLINARYACTIONTAKEN', action_taken
    FROM discipline
)
SELECT
    table_name, column_name, min(row_id) AS first_id, school_year::INTEGER AS school_year,
    upper(rtrim(val)) AS code, count(*) AS row_count
FROM sent s
WHERE val IS NOT NULL AND NOT EXISTS (
    FROM codes c WHERE c.domain = s.domain AND c.school_year = s.school_year AND c.code = upper(rtrim(val))
)
GROUP BY ALL
