SELECT
    id AS dim_student_id, texts[2] AS student_id, texts[3] AS first_name, texts[4] AS last_name,
    times[5]::DATE AS birthdate,
    CASE WHEN vals[6] IN ('1', 'True') THEN true WHEN vals[6] IN ('0', 'False') THEN false END AS is_active
FROM current_lines
WHERE source_table = 'students'
