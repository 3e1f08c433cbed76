WITH pupil_rows(table_name, row_id, student_id, school_id, school_year, collection_name) AS (
    SELECT 'k12_enrollment', enrollment_id, student_id, school_id, school_year, collection_name
    FROM k12_enrollment
    UNION ALL
    SELECT 'k12_person_race', race_row_id, student_id, school_id, school_year, collection_name
    FROM k12_person_race
    UNION ALL
    SELECT 'program_participation', participation_id, student_id, school_id, school_year, collection_name
    FROM program_participation
    UNION ALL
    SELECT 'discipline', discipline_id, student_id, school_id, school_year, collection_name
    FROM discipline
    UNION ALL
    SELECT 'course_section', course_row_id, student_id, school_id, school_year, collection_name
    FROM course_section
), tests AS (
    UNPIVOT (
        SELECT
            count(*) = count(DISTINCT row_id) AS keys,
            count(*) FILTER (school_year < 1990 OR school_year > 2030) = 0 AS years,
            count(*) FILTER (rtrim(school_id) <> '' AND NOT EXISTS (
                FROM org_rows WHERE org_kind = 'school' AND org_id = upper(rtrim(school_id))
            )) = 0 AS schools,
            count(*) FILTER (coalesce(rtrim(student_id), '') = '') = 0 AS students,
            count(*) FILTER (rtrim(collection_name) <> '' AND collection_name NOT ILIKE 'SY%') = 0 AS collections
        FROM pupil_rows
        GROUP BY table_name
    ) ON COLUMNS(*) INTO NAME tested VALUE met
)
SELECT
    category,
    CASE category WHEN 'ALL' THEN 25 ELSE 5 END::BIGINT AS total,
    count(*) FILTER (met) AS passed,
    count(*) FILTER (NOT met AND tested <> 'students') AS failed,
    count(*) FILTER (NOT met AND tested = 'students') AS warnings,
    total - count(met) AS skipped,
    CASE WHEN failed = 0 THEN 'PASS' WHEN failed <= passed // 10 THEN 'PASS_WITH_MINOR_ISSUES' ELSE 'FAIL' END
        AS verdict
FROM unnest(['keys', 'years', 'schools', 'students', 'collections', 'ALL']) AS categories(category)
LEFT JOIN tests ON category IN (tested, 'ALL')
GROUP BY category
