SELECT DISTINCT
    enrollment_id,
    nullif(upper(rtrim(street)), '') AS street,
    nullif(upper(rtrim(apartment)), '') AS apartment,
    nullif(upper(rtrim(city)), '') AS city,
    nullif(upper(rtrim(postal_code)), '') AS postal_code
FROM stays e
LEFT JOIN (SELECT stay_key, collection_name, unnest(addresses, recursive := true) FROM status_rows) a
    ON a.stay_key = e.stay_key AND a.collection_name = e.collection_name
    AND coalesce(record_start, DATE '1900-01-01') BETWEEN a.start_date AND coalesce(a.end_date, DATE '2026-12-31')
