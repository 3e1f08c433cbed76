SELECT
    org_id, start_date, end_date, org_name, parent_id AS lea_id, standard_type AS school_type,
    coalesce(list_position(
        ['Regular', 'Special', 'CareerAndTechnical', 'Alternative', 'Reportable'], standard_type
    ), -1) AS type_number,
    status,
    CASE is_charter WHEN true THEN 'YES' WHEN false THEN 'NO' ELSE 'MISSING' END AS charter,
    mailing_city, physical_city,
    coalesce(lies_abroad, false) AS out_of_state,
    phones[1].phone AS phone
FROM org_versions
WHERE org_kind = 'school'
