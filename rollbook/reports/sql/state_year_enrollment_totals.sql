SELECT
    state_code, school_year, count(*) AS enrollments, count(DISTINCT dim_student_id) AS unique_students,
    sum(student_count)::BIGINT AS total_count
FROM migrate_enrollment_extract
JOIN migrate_school_extract USING (dim_school_id)
WHERE school_year BETWEEN 2020 AND 2023
GROUP BY ALL
