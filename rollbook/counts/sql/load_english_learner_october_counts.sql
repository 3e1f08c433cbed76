SELECT
    enrollment_id, school_year, grade_level, sex, native_language,
    CASE WHEN EXISTS (
        FROM spells p
        WHERE p.stay_key = e.stay_key AND program_kind = 'special_ed' AND idea_indicator
            AND october_first BETWEEN begin_date AND p.last_day
    ) THEN 'Yes' ELSE 'No' END AS idea
FROM learner_stays e
WHERE october_first BETWEEN entry_date AND last_day
    AND word = 'Yes' AND october_first BETWEEN learner_from AND learner_until
    AND regexp_full_match(upper(rtrim(grade_level)), 'KG|UG|0[1-9]|1[0-3]')
    AND EXISTS (FROM agency_periods a WHERE october_first BETWEEN a.start_date AND a.last_day)
QUALIFY precedence = max(precedence) OVER (PARTITION BY enrollment_id)
