-- Enrollments that are exactly a student version, with each English learner period of their key.
SELECT
    e.*, s.word, s.precedence, coalesce(c.standard, 'MISSING') AS native_language,
    coalesce(s.first_day, DATE '0001-01-01') AS learner_from, s.last_day AS learner_until
FROM yearly_stays e
JOIN status_periods s ON s.stay_key = e.stay_key AND s.status = 'english_learner'
JOIN status_rows r ON r.status_id = s.row_id
LEFT JOIN codes c
    ON c.domain = 'REFLANGUAGE' AND c.school_year = e.school_year AND c.code = upper(rtrim(r.native_language))
WHERE NOT sex_unmapped AND EXISTS (
    FROM student_periods v
    WHERE v.person = e.person AND v.start_date = entry_date AND v.end_date IS NOT DISTINCT FROM exit_date
)
