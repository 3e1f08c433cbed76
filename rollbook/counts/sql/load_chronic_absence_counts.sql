SELECT
    enrollment_id, school_year, school_version, grade_level, sex,
    homeless, section504, economic, english_learner, idea
FROM entering_stays
WHERE NOT sex_unmapped
