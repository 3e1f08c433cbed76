SELECT
    school_year, report_level, org_id, category_set,
    CASE WHEN contains(category_set, 'grade') THEN grade_level ELSE 'ALL' END AS grade_level,
    CASE WHEN contains(category_set, 'race') THEN race ELSE 'ALL' END AS race,
    CASE WHEN contains(category_set, 'sex') THEN sex ELSE 'ALL' END AS sex,
    count(DISTINCT student_id) AS students, count(*) AS enrollments
FROM load_membership_counts,
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id),
    unnest(['grade_race_sex', 'grade_race', 'grade_sex', 'race_sex', 'grade', 'total']) AS each(category_set)
WHERE org_id IS NOT NULL
GROUP BY ALL
