-- Enrollments with clean ids, their enrollment key and person, and sex and grade in standard codes.
SELECT
    e.* REPLACE (
        nullif(upper(rtrim(student_id)), '') AS student_id,
        nullif(upper(rtrim(lea_id)), '') AS lea_id,
        nullif(upper(rtrim(school_id)), '') AS school_id,
        coalesce(upper(rtrim(collection_name)), '') AS collection_name,
        e.school_year::INTEGER AS school_year,
        record_start::DATE AS record_start,
        record_end::DATE AS record_end,
        coalesce(s.standard, 'MISSING') AS sex,
        coalesce(g.standard, 'MISSING') AS grade_level
    ),
    CASE WHEN rtrim(e.student_id) <> '' THEN
        [coalesce(upper(rtrim(part)), '') FOR part IN [e.student_id, e.lea_id, e.school_id]]
    END AS stay_key,
    CASE WHEN rtrim(e.student_id) <> '' THEN
        [coalesce(upper(rtrim(part)), '') FOR part IN [e.student_id, first_name, middle_name, last_name]]
        || [coalesce(birthdate, DATE '1900-01-01')::VARCHAR]
    END AS person,
    coalesce(exit_date, DATE '2026-12-31') AS last_day,
    upper(rtrim(e.grade_level)) AS sent_grade,
    e.collection_name AS sent_collection,
    e.sex IS NOT NULL AND s.standard IS NULL AS sex_unmapped
FROM k12_enrollment e
LEFT JOIN codes s
    ON s.domain = 'REFSEX' AND s.school_year = e.school_year AND s.code = upper(rtrim(e.sex))
LEFT JOIN codes g
    ON g.domain = 'REFGRADELEVEL/000100' AND g.school_year = e.school_year
    AND g.code = upper(rtrim(e.grade_level))
