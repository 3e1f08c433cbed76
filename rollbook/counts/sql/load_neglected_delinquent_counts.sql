SELECT
    enrollment_id, e.school_year, coalesce(c.standard, 'MISSING') AS program_type, grade_level, sex,
    english_learner, e.idea
FROM entering_stays e
LEFT JOIN spells p
    ON p.stay_key = e.stay_key AND program_kind = 'n_or_d' AND begin_date BETWEEN entry_date AND e.last_day
LEFT JOIN codes c
    ON c.domain = 'REFNEGLECTEDPROGRAMTYPE' AND c.school_year = p.school_year
    AND c.code = upper(rtrim(p.program_type))
WHERE NOT sex_unmapped
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY begin_date DESC, participation_id) = 1
