-- Whether each high school enrollment ended in dropping out, beside its absence rate.
SELECT
    school_year, enrollment_id, coalesce(outcome = 'Dropout', false) AS dropped_out,
    coalesce(days_absent / nullif(school_days, 0), 0) AS absence_rate
FROM stay_outcomes
WHERE grade_level IN ('09', '10', '11', '12')
