-- College terms with clean ids, their person, and their codes in standard form where mapped.
SELECT
    e.* REPLACE (
        nullif(upper(rtrim(student_id)), '') AS student_id,
        nullif(upper(rtrim(institution_id)), '') AS institution_id,
        nullif(upper(rtrim(collection_name)), '') AS collection_name,
        e.school_year::INTEGER AS school_year,
        record_start::DATE AS record_start,
        record_end::DATE AS record_end,
        coalesce(x.standard, 'MISSING') AS exit_type
    ),
    CASE WHEN rtrim(e.student_id) <> '' THEN
        [coalesce(upper(rtrim(part)), '') FOR part IN [e.student_id, first_name, middle_name, last_name]]
        || [coalesce(birthdate, DATE '1900-01-01')::VARCHAR]
    END AS person,
    s.standard AS standard_sex,
    coalesce(t.standard, 'MISSING') AS standard_term
FROM ps_enrollment e
LEFT JOIN codes s
    ON s.domain = 'REFSEX' AND s.school_year = e.school_year AND s.code = upper(rtrim(e.sex))
LEFT JOIN codes t
    ON t.domain = 'REFACADEMICTERMDESIGNATOR' AND t.school_year = e.school_year
    AND t.code = upper(rtrim(e.term))
LEFT JOIN codes x
    ON x.domain = 'REFPSEXITORWITHDRAWALTYPE' AND x.school_year = e.school_year
    AND x.code = upper(rtrim(e.exit_type))
