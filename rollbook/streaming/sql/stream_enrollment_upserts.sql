SELECT
    enrollment_id, e.student_id, e.lea_id, e.school_id, e.entry_date, e.exit_date, sent.grade_level,
    e.run_datetime, count(*) OVER (PARTITION BY stay_key, e.entry_date) AS deliveries
FROM stays e
JOIN k12_enrollment sent USING (enrollment_id)
WHERE e.student_id IS NOT NULL AND e.entry_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stay_key, e.entry_date ORDER BY e.run_datetime DESC NULLS LAST, enrollment_id DESC
) = 1
