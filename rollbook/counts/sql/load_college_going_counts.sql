SELECT
    enrollment_id, school_year,
    EXISTS (
        FROM terms t
        WHERE t.student_id = e.student_id
            AND upper(rtrim(t.last_name)) = nullif(upper(rtrim(e.last_name)), '')
            AND coalesce(t.birthdate, DATE '1900-01-01') = coalesce(e.birthdate, DATE '1900-01-01')
    ) AS in_college,
    grade_level, economic, english_learner, idea
FROM entering_stays e
