-- The seats and the exact number of distinct course takers at each level.
SELECT
    school_year, report_level, upper(rtrim(org)) AS org_id,
    count(*) AS seats, count(DISTINCT upper(rtrim(student_id))) AS students
FROM course_section,
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org)
WHERE rtrim(student_id) <> '' AND rtrim(org) <> '' AND school_year IS NOT NULL
GROUP BY ALL
