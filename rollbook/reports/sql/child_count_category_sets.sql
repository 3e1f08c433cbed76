SELECT
    c.school_year, report_level, org_id, category_set,
    CASE WHEN contains(category_set, 'disability') THEN disability_type ELSE 'ALL' END AS disability_type,
    CASE WHEN contains(category_set, 'environment') THEN environment ELSE 'ALL' END AS environment,
    CASE WHEN contains(category_set, 'race') THEN race ELSE 'ALL' END AS race,
    CASE WHEN contains(category_set, 'sex') THEN c.sex ELSE 'ALL' END AS sex,
    CASE
        WHEN NOT starts_with(category_set, 'age') THEN 'ALL'
        WHEN age = -1 THEN 'MISSING'
        WHEN age > 5 OR (age = 5 AND c.grade_level <> 'PK') THEN 'SCHOOL_AGE'
        ELSE 'EARLY_CHILDHOOD'
    END AS age_group,
    CASE WHEN starts_with(category_set, 'age') THEN age::VARCHAR ELSE 'ALL' END AS age,
    count(DISTINCT student_id) AS students
FROM load_child_counts c JOIN stays USING (enrollment_id),
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id),
    unnest([
        'disability_environment', 'disability_race', 'environment_sex', 'age_disability', 'age_environment',
        'disability', 'total'
    ]) AS each(category_set)
WHERE org_id IS NOT NULL
GROUP BY ALL
