-- Term results and awards with clean ids.
SELECT * REPLACE (
    nullif(upper(rtrim(student_id)), '') AS student_id,
    nullif(upper(rtrim(institution_id)), '') AS institution_id,
    nullif(upper(rtrim(collection_name)), '') AS collection_name
)
FROM ps_academic_record
