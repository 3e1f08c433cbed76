SELECT
    state_code, lea_name, school_name, school_year, count(*) AS total_enrollments,
    count(DISTINCT dim_student_id) AS unique_students, avg(student_count) AS avg_student_count
FROM migrate_enrollment_extract
JOIN migrate_school_extract USING (dim_school_id)
WHERE school_year IS NOT NULL
GROUP BY ALL
