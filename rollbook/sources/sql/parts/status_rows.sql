-- Status rows with their enrollment key.
SELECT
    * REPLACE (
        coalesce(upper(rtrim(collection_name)), '') AS collection_name,
        record_start::DATE AS record_start
    ),
    [coalesce(upper(rtrim(part)), '') FOR part IN [student_id, lea_id, school_id]] AS stay_key
FROM person_status
WHERE rtrim(student_id) <> ''
