-- The pupil history after two deliveries, without its surrogate keys.
WITH inserted AS (
    SELECT
        enrollment_id AS source_id, student_id, entry_date AS start_date, exit_date,
        CASE WHEN run_datetime < TIMESTAMP '2023-01-01' THEN 1 ELSE 2 END AS batch
    FROM stays
    WHERE student_id IS NOT NULL AND entry_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, entry_date ORDER BY batch, enrollment_id) = 1
)
SELECT
    v.source_id, v.student_id, v.start_date,
    coalesce(
        v.exit_date, min(later.start_date) FILTER (later.batch <= v.batch) - 1, min(later.start_date) - 1
    ) AS end_date,
    v.batch
FROM inserted v
LEFT JOIN inserted later ON later.student_id = v.student_id AND later.start_date > v.start_date
GROUP BY v.source_id, v.student_id, v.start_date, v.exit_date, v.batch
