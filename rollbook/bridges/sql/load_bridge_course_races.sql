WITH known AS (
    SELECT enrollment_id, race FROM stays JOIN race_rows USING (stay_key, collection_name) WHERE race <> 'MISSING'
    UNION
    SELECT enrollment_id, 'HispanicorLatinoEthnicity' FROM stays WHERE hispanic
)
SELECT course_row_id, enrollment_id, coalesce(race, 'MISSING') AS race
FROM load_fact_course_sections
LEFT JOIN known USING (enrollment_id)
