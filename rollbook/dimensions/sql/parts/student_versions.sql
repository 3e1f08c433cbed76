-- One version per person and entry date, ended by its first row or else by the id's next version.
SELECT
    enrollment_id AS source_id, student_id, first_name, middle_name, last_name, birthdate, person,
    entry_date AS start_date,
    coalesce(exit_date, (
        SELECT min(later.entry_date) - 1 FROM stays later
        WHERE later.student_id = e.student_id AND later.entry_date > e.entry_date
    )) AS end_date
FROM stays e
WHERE student_id IS NOT NULL AND entry_date IS NOT NULL
QUALIFY enrollment_id = min(enrollment_id) OVER (PARTITION BY person, entry_date)
