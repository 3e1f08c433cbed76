SELECT
    enrollment_id, school_year, lea_version, grade_level, sex,
    homeless, economic, english_learner, foster, idea
FROM entering_stays
WHERE NOT sex_unmapped
