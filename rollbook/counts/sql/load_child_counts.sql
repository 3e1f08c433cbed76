SELECT
    p.participation_id, p.school_year, enrollment_id,
    coalesce(nullif(greatest(year(age(december_first, birthdate)), 0), 0), -1) AS age,
    grade_level, sex, race,
    coalesce(d.standard, 'MISSING') AS disability_type,
    coalesce(c.standard, 'MISSING') AS environment,
    coalesce((
        SELECT arg_max(word, precedence) FROM status_periods s
        WHERE s.stay_key = p.stay_key AND status = 'english_learner'
            AND december_first BETWEEN s.first_day AND s.last_day
    ), 'MISSING') AS english_learner
FROM spells p
JOIN yearly_stays e USING (stay_key, school_year)
JOIN disability_entries d USING (participation_id)
LEFT JOIN codes c
    ON c.domain = 'REFIDEAENVIRONMENT' AND c.school_year = p.school_year AND c.code = upper(rtrim(p.environment))
WHERE december_first BETWEEN p.begin_date AND p.last_day
    AND december_first BETWEEN e.entry_date AND e.last_day
    AND d.is_primary AND december_first BETWEEN d.start_date AND coalesce(d.end_date, DATE '2026-12-31')
    AND NOT sex_unmapped AND age <= 130
    AND EXISTS (FROM agency_periods a WHERE december_first BETWEEN a.start_date AND a.last_day)
    AND EXISTS (
        FROM student_periods v WHERE v.person = e.person AND december_first BETWEEN v.start_date AND v.last_day
    )
QUALIFY row_number() OVER (
    PARTITION BY p.participation_id ORDER BY entry_date DESC, enrollment_id, d.start_date DESC, d.place
) = 1
