-- Race rows with their enrollment key and, where it is mapped, their standard race.
SELECT
    race_row_id,
    r.school_year::INTEGER AS school_year,
    [coalesce(upper(rtrim(part)), '') FOR part IN [student_id, lea_id, school_id]] AS stay_key,
    coalesce(upper(rtrim(collection_name)), '') AS collection_name,
    record_start::DATE AS record_start,
    upper(rtrim(race_type)) AS race_type,
    c.standard AS race
FROM k12_person_race r
LEFT JOIN codes c
    ON c.domain = 'REFRACE' AND c.school_year = r.school_year AND c.code = upper(rtrim(race_type))
WHERE rtrim(student_id) <> ''
