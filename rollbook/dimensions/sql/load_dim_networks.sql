SELECT org_id, start_date, end_date, org_name, standard_type AS org_type
FROM org_versions
WHERE org_kind = 'network'
