SELECT
    org_id, start_date, end_date, org_name, standard_type AS org_type, mailing_city, physical_city,
    phones[1].phone AS phone
FROM org_versions
WHERE org_kind = 'manager'
