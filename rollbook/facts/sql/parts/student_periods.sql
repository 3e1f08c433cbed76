-- The periods in which a person has a student version.
SELECT person, start_date, end_date, coalesce(end_date, DATE '2026-12-31') AS last_day FROM student_versions
