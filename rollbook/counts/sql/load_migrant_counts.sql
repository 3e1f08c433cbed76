SELECT enrollment_id, school_year, school_version, grade_level, migrant, english_learner, idea
FROM entering_stays
