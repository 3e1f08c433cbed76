-- Directory rows with clean ids and record dates.
SELECT * REPLACE (
    nullif(upper(rtrim(org_id)), '') AS org_id,
    nullif(upper(rtrim(parent_id)), '') AS parent_id,
    nullif(upper(rtrim(prior_id)), '') AS prior_id,
    nullif(upper(rtrim(officer_id)), '') AS officer_id,
    nullif(upper(rtrim(collection_name)), '') AS collection_name,
    school_year::INTEGER AS school_year,
    record_start::DATE AS record_start,
    record_end::DATE AS record_end
)
FROM org_directory
