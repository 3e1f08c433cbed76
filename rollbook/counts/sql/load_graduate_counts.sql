SELECT
    enrollment_id, e.school_year, c.standard AS diploma_type, sex, race,
    coalesce(max(word) FILTER (status = 'economic' AND word = 'Yes'), 'MISSING') AS economic,
    coalesce(max(word) FILTER (status = 'english_learner' AND word = 'Yes'), 'MISSING') AS english_learner,
    coalesce(max(word) FILTER (status = 'homeless' AND word = 'Yes'), 'MISSING') AS homeless,
    coalesce(max(word) FILTER (status = 'migrant' AND word = 'Yes'), 'MISSING') AS migrant,
    coalesce(arg_max(word, precedence) FILTER (status = 'idea'), 'MISSING') AS idea
FROM (SELECT *, make_date(school_year, 9, 30) AS september_last FROM yearly_stays) e
JOIN codes c
    ON c.domain = 'REFHIGHSCHOOLDIPLOMATYPE' AND c.school_year = e.school_year
    AND c.code = upper(rtrim(e.diploma_type))
LEFT JOIN status_periods s
    ON s.stay_key = e.stay_key AND s.first_day <= september_last
    AND (s.first_day >= october_first OR s.last_day > october_first)
WHERE NOT sex_unmapped
    AND entry_date <= september_last AND (entry_date >= october_first OR e.last_day > october_first)
    AND EXISTS (
        FROM agency_periods a
        WHERE a.start_date <= september_last AND (a.start_date >= october_first OR a.last_day > october_first)
    )
    AND EXISTS (
        FROM student_periods v
        WHERE v.person = e.person
            AND v.start_date <= september_last AND (v.start_date >= october_first OR v.last_day > october_first)
    )
GROUP BY ALL
