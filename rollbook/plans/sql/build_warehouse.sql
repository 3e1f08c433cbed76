SELECT job, 'SUCCESS' AS status, row_count, 1 AS completed_runs
FROM (
    SELECT 'load_dim_seas' AS job, count(*) AS row_count FROM load_dim_seas
    UNION ALL SELECT 'load_dim_leas', count(*) FROM load_dim_leas
    UNION ALL SELECT 'load_dim_schools', count(*) FROM load_dim_schools
    UNION ALL SELECT 'load_dim_students', count(*) FROM load_dim_students
    UNION ALL SELECT 'load_fact_enrollments', count(*) FROM k12_enrollment
    UNION ALL SELECT 'load_bridge_enrollment_races', count(*) FROM load_bridge_enrollment_races
    UNION ALL SELECT 'load_membership_counts', count(*) FROM load_membership_counts
)
