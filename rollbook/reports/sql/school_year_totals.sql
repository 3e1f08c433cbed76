SELECT count(*) AS total_enrollments, avg(student_count) AS avg_count
FROM migrate_enrollment_extract
WHERE school_year = 2023
