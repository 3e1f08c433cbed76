SELECT
    p.participation_id, p.school_year, p.end_date, enrollment_id,
    coalesce(nullif(greatest(year(age(
        CASE WHEN p.end_date < december_first THEN december_first - INTERVAL 1 YEAR ELSE december_first END,
        birthdate
    )), 0), 0), -1) AS age,
    sex,
    coalesce(CASE
        WHEN d.place IS NOT NULL AND (d.disability_type IS NULL OR d.standard IS NOT NULL) THEN c.standard
    END, 'MISSING') AS exit_reason,
    coalesce(CASE WHEN p.exit_reason IS NULL OR c.standard IS NOT NULL THEN d.standard END, 'MISSING')
        AS disability_type,
    coalesce((
        SELECT arg_max(word, precedence) FROM status_periods s
        WHERE s.stay_key = p.stay_key AND status = 'english_learner'
            AND p.end_date BETWEEN s.first_day AND s.last_day
    ), 'MISSING') AS english_learner
FROM spells p
JOIN yearly_stays e USING (stay_key, school_year)
LEFT JOIN disability_entries d
    ON d.participation_id = p.participation_id AND d.is_primary
    AND p.end_date BETWEEN d.start_date AND coalesce(d.end_date, DATE '2026-12-31')
LEFT JOIN codes c
    ON c.domain = 'REFSPECIALEDUCATIONEXITREASON' AND c.school_year = p.school_year
    AND c.code = upper(rtrim(p.exit_reason))
WHERE program_kind = 'special_ed'
    AND p.end_date BETWEEN year_start AND year_end
    AND p.end_date BETWEEN e.entry_date AND e.last_day
    AND NOT sex_unmapped AND age <= 130
    AND EXISTS (FROM agency_periods a WHERE p.end_date BETWEEN a.start_date AND a.last_day)
    AND EXISTS (
        FROM student_periods v WHERE v.person = e.person AND p.end_date BETWEEN v.start_date AND v.last_day
    )
QUALIFY row_number() OVER (
    PARTITION BY p.participation_id ORDER BY entry_date DESC, enrollment_id, d.start_date DESC, d.place
) = 1
