-- Program spells with their enrollment key.
SELECT
    * REPLACE (
        coalesce(upper(rtrim(collection_name)), '') AS collection_name,
        school_year::INTEGER AS school_year
    ),
    [coalesce(upper(rtrim(part)), '') FOR part IN [student_id, lea_id, school_id]] AS stay_key,
    coalesce(end_date, DATE '2026-12-31') AS last_day,
    CASE idea_indicator WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'MISSING' END AS idea
FROM program_participation
WHERE rtrim(student_id) <> ''
