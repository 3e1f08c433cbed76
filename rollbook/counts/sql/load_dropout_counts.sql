SELECT
    enrollment_id, e.school_year, coalesce(c.standard, 'MISSING') AS exit_grade, sex, race,
    homeless, section504, economic, english_learner, migrant, idea
FROM entering_stays e
LEFT JOIN codes c ON c.domain = 'REFGRADELEVEL/001210' AND c.school_year = e.school_year AND c.code = sent_grade
WHERE NOT sex_unmapped
