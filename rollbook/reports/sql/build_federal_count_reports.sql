WITH populations AS (
    SELECT 'special_ed_exit' AS report, * EXCLUDE (participation_id, end_date, age) FROM load_special_ed_exit_counts
    UNION ALL BY NAME SELECT 'homeless' AS report, * EXCLUDE (homeless_start, age) FROM load_homeless_counts
    UNION ALL BY NAME SELECT 'english_learner_october' AS report, * FROM load_english_learner_october_counts
    UNION ALL BY NAME SELECT 'english_learner_year' AS report, * FROM load_english_learner_year_counts
    UNION ALL BY NAME SELECT 'graduate' AS report, * FROM load_graduate_counts
    UNION ALL BY NAME SELECT 'title_i' AS report, * FROM load_title_i_counts
    UNION ALL BY NAME
    SELECT 'immigrant' AS report, * EXCLUDE (student_version) FROM load_immigrant_counts WHERE immigrant = 'Yes'
    UNION ALL BY NAME
    SELECT 'migrant' AS report, * EXCLUDE (school_version) FROM load_migrant_counts WHERE migrant = 'Yes'
    UNION ALL BY NAME
    SELECT 'neglected_delinquent' AS report, * FROM load_neglected_delinquent_counts WHERE program_type <> 'MISSING'
    UNION ALL BY NAME
    SELECT 'dropout' AS report, * FROM load_dropout_counts
    WHERE enrollment_id IN (
        SELECT enrollment_id FROM stays JOIN codes USING (school_year)
        WHERE domain = 'REFEXITORWITHDRAWALTYPE' AND code = upper(rtrim(exit_type)) AND standard = 'Dropout'
    )
    UNION ALL BY NAME
    SELECT 'chronic_absence' AS report, * EXCLUDE (school_version) FROM load_chronic_absence_counts
    WHERE enrollment_id IN (
        SELECT enrollment_id FROM stays WHERE school_days > 0 AND days_absent BETWEEN school_days * 0.1 AND school_days
    )
), described AS (
    UNPIVOT (SELECT *, 'ALL' AS total FROM populations)
    ON COLUMNS(* EXCLUDE (report, enrollment_id, school_year)) INTO NAME category VALUE value
)
SELECT report, d.school_year, report_level, org_id, category, value, count(DISTINCT student_id) AS students
FROM described d JOIN stays USING (enrollment_id),
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id)
WHERE org_id IS NOT NULL
GROUP BY ALL
