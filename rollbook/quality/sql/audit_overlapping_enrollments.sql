SELECT
    a.enrollment_id AS first_id, b.enrollment_id AS second_id, student_id,
    greatest(a.entry_date, b.entry_date) AS overlap_start,
    least(a.last_day, b.last_day) AS overlap_end,
    overlap_end - overlap_start + 1 AS overlap_days,
    make_date(school_year - 1, 10, 1) BETWEEN overlap_start AND overlap_end AS on_count_date
FROM stays a
JOIN stays b USING (student_id, school_year)
WHERE a.enrollment_id < b.enrollment_id AND a.school_id <> b.school_id AND school_year BETWEEN 1900 AND 2100
    AND coalesce(a.birthdate, DATE '1900-01-01') = coalesce(b.birthdate, DATE '1900-01-01')
    AND a.entry_date IS NOT NULL AND b.entry_date IS NOT NULL AND overlap_start <= overlap_end
