-- Enrollments whose entry has an agency and a student version, with the statuses begun during them.
WITH begun AS (
    SELECT
        enrollment_id,
        coalesce(arg_max(word, precedence) FILTER (status = 'economic'), 'MISSING') AS economic,
        coalesce(arg_max(word, precedence) FILTER (status = 'english_learner'), 'MISSING') AS english_learner,
        coalesce(arg_max(word, precedence) FILTER (status = 'homeless'), 'MISSING') AS homeless,
        coalesce(arg_max(word, precedence) FILTER (status = 'migrant'), 'MISSING') AS migrant,
        coalesce(arg_max(word, precedence) FILTER (status = 'foster'), 'MISSING') AS foster,
        coalesce(arg_max(word, precedence) FILTER (status = 'section504'), 'MISSING') AS section504,
        coalesce(arg_max(word, precedence) FILTER (status = 'immigrant'), 'MISSING') AS immigrant,
        coalesce(arg_max(word, precedence) FILTER (status = 'idea'), 'MISSING') AS idea
    FROM yearly_stays e
    LEFT JOIN status_periods s ON s.stay_key = e.stay_key AND s.first_day BETWEEN entry_date AND e.last_day
    GROUP BY ALL
), known AS (
    SELECT enrollment_id, max(v.start_date) AS student_version
    FROM yearly_stays e
    JOIN student_periods v ON v.person = e.person AND entry_date BETWEEN v.start_date AND v.last_day
    GROUP BY ALL
)
SELECT
    e.*, begun.* EXCLUDE (enrollment_id), student_version,
    l.start_date AS lea_version, s.start_date AS school_version
FROM yearly_stays e
JOIN begun USING (enrollment_id)
JOIN known USING (enrollment_id)
LEFT JOIN org_versions l
    ON l.org_kind = 'lea' AND l.org_id = lea_id AND entry_date BETWEEN l.start_date AND l.last_day
LEFT JOIN org_versions s
    ON s.org_kind = 'school' AND s.org_id = school_id AND entry_date BETWEEN s.start_date AND s.last_day
WHERE EXISTS (FROM agency_periods a WHERE entry_date BETWEEN a.start_date AND a.last_day)
