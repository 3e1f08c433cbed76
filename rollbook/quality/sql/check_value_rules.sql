SELECT
    nullif(collection_name, '') AS collection_name, rule, count(*) AS checked,
    count(*) FILTER (broken) AS violations, min(enrollment_id) FILTER (broken) AS first_id
FROM stays e
LEFT JOIN codes c ON c.domain = 'REFGRADELEVEL/000100' AND c.school_year = e.school_year AND c.code = sent_grade,
(VALUES
    ('negative_measure', fte < 0 OR school_days < 0 OR days_absent < 0),
    ('year_out_of_range', e.school_year < 1990 OR e.school_year > 2030),
    ('future_birth', birthdate > DATE '2026-12-31'),
    ('unknown_grade', sent_grade IS NOT NULL AND c.standard IS NULL),
    ('exit_before_entry', exit_date < entry_date)
) AS rules(rule, broken)
GROUP BY ALL
