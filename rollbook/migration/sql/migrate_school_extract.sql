SELECT
    id AS dim_school_id, texts[2] AS school_name, texts[3] AS school_id, texts[4] AS lea_name,
    texts[5] AS state_code, texts[6] AS school_type, times[7] AS record_start, times[8] AS record_end
FROM current_lines
WHERE source_table = 'schools'
