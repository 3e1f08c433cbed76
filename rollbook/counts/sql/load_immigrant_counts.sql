SELECT enrollment_id, school_year, student_version, grade_level, sex, immigrant, english_learner
FROM entering_stays
WHERE NOT sex_unmapped
