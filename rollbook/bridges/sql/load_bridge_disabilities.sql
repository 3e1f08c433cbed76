SELECT DISTINCT enrollment_id, coalesce(d.standard, 'MISSING') AS disability_type
FROM stays e
LEFT JOIN disability_entries d
    ON d.stay_key = e.stay_key AND d.collection_name = e.collection_name
    AND coalesce(record_start, DATE '1900-01-01') BETWEEN d.start_date AND coalesce(d.end_date, DATE '2026-12-31')
