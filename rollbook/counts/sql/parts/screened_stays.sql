-- Enrollments that hold 1 October, with the first reason not to count them.
SELECT
    *,
    CASE
        WHEN student_id IS NULL THEN 'no_student_id'
        WHEN NOT regexp_full_match(coalesce(sent_grade, ''), 'PK|KG|UG|0[1-9]|1[0-3]') THEN 'grade_excluded'
        WHEN sex_unmapped THEN 'unmapped_sex'
        WHEN year(age(october_first, birthdate)) > 130 THEN 'age_over_130'
        WHEN NOT EXISTS (FROM agency_periods a WHERE october_first BETWEEN a.start_date AND a.last_day)
            THEN 'no_sea_version'
        WHEN NOT EXISTS (
            FROM student_periods v WHERE v.person = e.person AND october_first BETWEEN v.start_date AND v.last_day
        ) THEN 'no_student_version'
    END AS reason
FROM yearly_stays e
WHERE october_first BETWEEN entry_date AND last_day
