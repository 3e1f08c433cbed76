WITH onset AS (
    SELECT
        enrollment_id, e.school_year, stay_key, person, homeless_start,
        coalesce(nullif(greatest(year(age(year_start, birthdate)), 0), 0), -1) AS age,
        coalesce(c.standard, 'MISSING') AS homeless_residence,
        CASE
            WHEN s.homeless_residence IS NOT NULL AND c.standard IS NULL THEN 'MISSING'
            WHEN s.homeless_unaccompanied THEN 'Yes'
            WHEN NOT s.homeless_unaccompanied THEN 'No'
            ELSE 'MISSING'
        END AS homeless_unaccompanied
    FROM yearly_stays e
    JOIN status_rows s USING (stay_key)
    LEFT JOIN codes c
        ON c.domain = 'REFHOMELESSNIGHTTIMERESIDENCE' AND c.school_year = e.school_year
        AND c.code = upper(rtrim(s.homeless_residence))
    WHERE homeless AND homeless_start BETWEEN entry_date AND last_day AND NOT sex_unmapped
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY homeless_start DESC, status_id) = 1
)
SELECT
    enrollment_id, school_year, homeless_start, age, homeless_residence, homeless_unaccompanied,
    coalesce(arg_max(word, precedence) FILTER (status = 'english_learner'), 'MISSING') AS english_learner,
    coalesce(arg_max(word, precedence) FILTER (status = 'migrant'), 'MISSING') AS migrant,
    coalesce(max(word) FILTER (status = 'idea' AND word = 'Yes'), 'MISSING') AS idea
FROM onset e
LEFT JOIN status_periods s ON s.stay_key = e.stay_key AND homeless_start BETWEEN s.first_day AND s.last_day
WHERE age <= 130
    AND EXISTS (FROM agency_periods a WHERE homeless_start BETWEEN a.start_date AND a.last_day)
    AND EXISTS (
        FROM student_periods v WHERE v.person = e.person AND homeless_start BETWEEN v.start_date AND v.last_day
    )
GROUP BY ALL
